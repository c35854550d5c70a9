"""Reading sorted rows in Arrow batches that never cut a group in two."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def whole_groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[tuple[dict[str, np.ndarray], np.ndarray]]:
    """Columns of the next rows, and where each group of equal keys begins (with the row count last).

    Rows must arrive sorted by the integer columns `keys`; a group is held until its last row came.
    """

    def parts(table: pa.Table) -> tuple[dict[str, np.ndarray], np.ndarray]:
        columns = {n: table.column(n).combine_chunks().to_numpy(zero_copy_only=False) for n in table.column_names}
        change = np.zeros(len(table), bool)
        for key in keys:
            change[1:] |= columns[key][1:] != columns[key][:-1]
        return columns, np.concatenate([[0], np.flatnonzero(change), [len(table)]])

    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        last = tuple(batch.column(k)[batch.num_rows - 1].as_py() for k in keys)
        if held and last == tuple(held[0].column(k)[held[0].num_rows - 1].as_py() for k in keys):
            held.append(batch)
            continue
        columns = [batch.column(k).to_numpy() for k in keys]
        tail = batch.num_rows - 1
        same = np.logical_and.reduce([c == v for c, v in zip(columns, last)])
        tail = int(np.argmax(same))
        done = pa.Table.from_batches([*held, batch.slice(0, tail)])
        if len(done):
            yield parts(done)
        held = [batch.slice(tail)]
    if held:
        yield parts(pa.Table.from_batches(held))


def ranges(first: np.ndarray, end: np.ndarray, most: int = 500_000) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(row, partner) arrays that pair each row i with first[i] .. end[i] - 1, about `most` pairs at a time."""
    count = np.maximum(end - first, 0)
    block = np.cumsum(count) // most
    for b in np.unique(block[count > 0]):
        rows = np.flatnonzero((block == b) & (count > 0))
        n = count[rows]
        yield np.repeat(rows, n), np.arange(n.sum()) + np.repeat(first[rows] - np.cumsum(n) + n, n)
