"""Packing documents into training sequences with a bounded-space online best fit.

Each task keeps a fixed number of open sequences in lists by free space, and a bitset of the
non-empty lists.  An arriving piece goes to the open sequence whose free space fits it most
tightly; if none fits, a new one opens, and when too many are open the fullest one closes.
Arrivals are ordered longest first, which leaves short pieces to fill the gaps.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.pretokens import chunks, encoder


class OpenBins:
    """Best fit over at most `most_open` bins of a fixed size."""

    def __init__(self, size: int, most_open: int):
        self.size, self.most_open = size, most_open
        self.by_free: list[list[int]] = [[] for _ in range(size + 1)]
        self.free_set, self.open, self.made = 0, 0, 0

    def place(self, length: int) -> tuple[int, int]:
        """Bin number and offset of a piece of 1 to `size` tokens."""
        fits = self.free_set >> length
        if fits:
            free = length + (fits & -fits).bit_length() - 1
            number = self._take(free)
        else:
            free, number = self.size, self.made
            self.made += 1
        if free > length:
            if self.open == self.most_open:
                self._take((self.free_set & -self.free_set).bit_length() - 1)
            self.by_free[free - length].append(number)
            self.free_set |= 1 << free - length
            self.open += 1
        return number, self.size - free

    def _take(self, free: int) -> int:
        number = self.by_free[free].pop()
        if not self.by_free[free]:
            self.free_set ^= 1 << free
        self.open -= 1
        return number


def cut_documents(docs: DataFrame, tokenizer: str, end_id: int, size: int) -> DataFrame:
    """Pieces of at most `size` tokens: doc_id, piece, start, length, ids (little-endian uint32)."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in chunks(batch.column(1), 250_000):
                encoded = encoder(tokenizer).encode(texts, end_id)
                pieces = -(-encoded.counts // size)
                owner = np.repeat(np.arange(len(texts)), pieces)
                piece = np.arange(len(owner)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                length = np.minimum(size, encoded.counts[owner] - piece * size)
                places = np.append(0, np.cumsum(length) * 4).astype(np.int32)
                yield pa.record_batch({
                    "doc_id": batch.column(0).slice(first, len(texts)).take(pa.array(owner)),
                    "piece": piece.astype(np.int32), "start": piece * size, "length": length,
                    "ids": pa.Array.from_buffers(pa.binary(), len(owner), [None, pa.py_buffer(places), pa.py_buffer(encoded.ids.astype("<u4").tobytes())]),
                })

    rows = docs.select(F.col("doc_id").cast("long"), "text")
    return rows.mapInArrow(cut, "doc_id long, piece int, start long, length long, ids binary")


def pack_documents(
    docs: DataFrame, tokenizer: str, end_id: int = 0, size: int = 2048, most_open: int = 1 << 14, bytes_per_task: int = 48 << 20
) -> DataFrame:
    """Every document's tokens (with end_id after each) placed in sequences of at most `size` tokens.

    Returns the pieces of `cut_documents` with sequence_id and offset.  Only documents longer than
    `size` are cut.  A null text is empty and gives its end_id alone; repeated rows are packed like
    any others; other columns are ignored.  Each task packs the tokens of about `bytes_per_task` of text.
    """
    # A row counts 16 bytes besides its text, so that very many empty texts are spread too.
    total = docs.agg(F.sum(F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 16)).first()[0] or 0
    tasks = max(1, round(total / bytes_per_task))

    # Only lengths go to the workers; Spark keeps the ids beside them.
    @F.arrow_udf("struct<sequence_id: long, offset: long>")
    def place(lengths: Iterator[pa.Array]) -> Iterator[pa.Array]:
        bins, base = OpenBins(size, most_open), TaskContext.get().partitionId() << 40
        for batch in lengths:
            placed = [bins.place(n) for n in batch.to_pylist()]
            number, offset = np.array(placed, np.int64).reshape(-1, 2).T
            yield pa.StructArray.from_arrays([pa.array(base + number), pa.array(offset)], ["sequence_id", "offset"])

    pieces = cut_documents(docs, tokenizer, end_id, size)
    return (
        pieces.repartition(tasks, F.xxhash64("doc_id", "piece", "ids"))
        .sortWithinPartitions(F.desc("length"), "doc_id", "piece")
        .withColumn("place", place.asNondeterministic()("length"))
        .select(*pieces.columns, "place.*")
    )
