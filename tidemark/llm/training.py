"""What the byte-level classifiers share: reading texts, laying them out in blocks, samples to learn from, and Adam."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def byte_blocks(texts: Sequence[str], size: int, more: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of the texts in rows of `size`, zero-padded, and the rows per text (one at least, and `more` empty ones)."""
    raw = [t.encode("utf-8", "surrogatepass") for t in texts]
    rows = np.array([max(1, -(-len(t) // size)) + more for t in raw], np.int64)
    out = np.zeros(int(rows.sum()) * size, np.uint8)
    for start, text in zip(((np.cumsum(rows) - rows) * size).tolist(), raw):
        out[start : start + len(text)] = np.frombuffer(text, np.uint8)
    return out.reshape(-1, size), rows


def with_texts(docs: DataFrame, keep: Sequence[str], *more: Column) -> DataFrame:
    """The columns `keep` in a struct `row`, then `more`, and `text` unless the struct has it: texts are sent to a worker once."""
    return docs.select(F.struct(*keep).alias("row"), *more, *([] if "text" in keep else ["text"]))


def texts_of(batch: pa.RecordBatch) -> pa.Array:
    """The texts of a batch of `with_texts`."""
    return batch.column("text") if "text" in batch.schema.names else batch.column("row").field("text")


def share_of(key: Column, most: int, total: int) -> Column:
    """Whether a row is in a share of about `most` rows of `total`, by two hashes of its key, down to shares of 1e-18."""
    coarse, fine = 10**6, 10**12
    place = F.pmod(F.xxhash64(key, F.lit("sample")), F.lit(coarse)) * fine + F.pmod(F.xxhash64(key, F.lit("finer")), F.lit(fine))
    return place < -(-coarse * fine * most // total)


def sample(rows: DataFrame, key: Column, most: int) -> DataFrame:
    """About `most` rows (never over 1.2 times as many), chosen by a hash of their key; all rows if there are fewer."""
    total = rows.count()
    if total <= most:
        return rows
    return rows.where(share_of(key, most, total)).limit(most * 6 // 5)


class Adam:
    """Adam steps on a list of arrays, in place."""

    def __init__(self, weights: Sequence[np.ndarray], rate: float):
        self.weights, self.rate, self.steps = weights, rate, 0
        self.mean = [np.zeros_like(w) for w in weights]
        self.square = [np.zeros_like(w) for w in weights]

    def step(self, gradients: Iterable[np.ndarray], scale: float = 1.0) -> None:
        self.steps += 1
        for w, m, s, g in zip(self.weights, self.mean, self.square, gradients):
            m += 0.1 * (g - m)
            s += 0.001 * (g * g - s)
            w -= scale * self.rate * (m / (1 - 0.9**self.steps)) / (np.sqrt(s / (1 - 0.999**self.steps)) + 1e-8)
