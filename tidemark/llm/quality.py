"""Text quality from a byte-level convolutional network.

Learned filters slide over overlapping chunks of bytes that cover the whole document; each filter's
strongest response anywhere is kept, and a logistic unit combines them into one probability.  The
network is trained here, in numpy.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.llm.pretokens import chunks
from tidemark.llm.training import Adam, byte_blocks, sample, texts_of, with_texts

HALF = 16
DEPTH = 8


class ByteCnn:
    """Byte embeddings, filters over chunks of two half-chunks, and the output weights."""

    def __init__(self, filters: int = 32, seed: int = 0, kind: type = np.float32):
        rng = np.random.default_rng(seed)
        self.embedding = rng.normal(0, 0.5, (256, DEPTH)).astype(kind)
        self.filters = rng.normal(0, (2 * HALF * DEPTH) ** -0.5, (2, HALF * DEPTH, filters)).astype(kind)
        self.bias = np.zeros(filters, kind)
        self.output = rng.normal(0, filters**-0.5, filters).astype(kind)
        self.offset = np.zeros(1, kind)

    @property
    def weights(self) -> list[np.ndarray]:
        return [self.embedding, self.filters, self.bias, self.output, self.offset]

    def _responses(self, blocks: np.ndarray) -> np.ndarray:
        """Each filter on each chunk; a chunk is a block and the one after it."""
        x = self.embedding[blocks].reshape(len(blocks), -1)
        y = x @ self.filters[0]
        y[:-1] += (x @ self.filters[1])[1:]
        return y + self.bias

    def probabilities(self, texts: list[str]) -> np.ndarray:
        blocks, rows = byte_blocks(texts, HALF, more=1)
        y = self._responses(blocks)
        y[np.cumsum(rows) - 1] = 0  # the empty block that ends each text
        top = np.maximum.reduceat(y, np.cumsum(rows) - rows)
        return 1 / (1 + np.exp(-(top @ self.output + self.offset[0]).astype(np.float64)))

    def gradients(self, texts: list[str], labels: np.ndarray) -> tuple[float, list[np.ndarray]]:
        """Mean cross-entropy and its gradient for each of `weights`; only the strongest chunks matter."""
        blocks, rows = byte_blocks(texts, HALF, more=1)
        y = self._responses(blocks)
        ends = np.cumsum(rows)
        y[ends - 1] = 0
        at = np.stack([y[a:b].argmax(0) + a for a, b in zip(ends - rows, ends)])
        top = np.take_along_axis(y, at, 0)
        p = 1 / (1 + np.exp(-(top @ self.output + self.offset[0])))
        loss = -np.log(np.where(labels == 1, p, 1 - p) + 1e-9).mean()
        error = ((p - labels) / len(labels)).astype(y.dtype)
        d_top = error[:, None] * self.output * ~np.isin(at, ends - 1)
        d_embedding, d_filters = np.zeros_like(self.embedding), np.zeros_like(self.filters)
        for half in range(2):
            part = blocks[np.minimum(at + half, len(blocks) - 1)]
            d_filters[half] = np.einsum("dfk,df->kf", self.embedding[part].reshape(*at.shape, -1), d_top)
            back = d_top[:, :, None] * self.filters[half].T
            np.add.at(d_embedding, part.ravel(), back.reshape(-1, DEPTH))
        return float(loss), [d_embedding, d_filters, d_top.sum(0), error @ top, error.sum(keepdims=True)]


def train(texts: list[str], labels: np.ndarray, steps: int = 500, batch: int = 64, seed: int = 0) -> ByteCnn:
    """Fits a network to whole texts with labels 0 and 1."""
    model, rng = ByteCnn(seed=seed), np.random.default_rng(seed)
    adam = Adam(model.weights, 0.004)
    order = np.concatenate([rng.permutation(len(texts)) for _ in range(-(-steps * batch // len(texts)))])
    for step in range(steps):
        rows = order[step * batch : (step + 1) * batch]
        _, gradients = model.gradients([texts[i] for i in rows], labels[rows])
        adam.step(gradients, 1 - step / steps)
    return model


def score_quality(
    docs: DataFrame, labels: DataFrame, learn_from: Column, threshold: float = 0.3, train_docs: int = 4000, longest: int = 16_000,
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """The columns `keep` of every row of `docs`, in a struct `row`, with score and predicted (1 if score >= threshold).

    The network learns `quality` (0 or 1) in `labels` from about `train_docs` labelled documents of
    at most `longest` characters where `learn_from` holds; a score reads the whole text and nothing
    else.  A null text counts as empty.  If there is nothing to learn from, every score is 0.5.
    Repeated rows each give a row; other columns are ignored.
    """
    marks = labels.where("quality in (0, 1)").groupBy("doc_id").agg(F.max("quality").cast("int").alias("mark"))
    known = docs.where(learn_from & (F.length("text") <= longest)).select("doc_id", "text").join(marks, "doc_id")
    found = sample(known, F.col("doc_id"), train_docs).select("text", "mark").toPandas()
    model = docs.sparkSession.sparkContext.broadcast(train(found["text"].tolist(), found["mark"].to_numpy()) if len(found) else None)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, texts in chunks(texts_of(batch), 250_000):
                p = model.value.probabilities(texts) if model.value else np.full(len(texts), 0.5)
                yield pa.record_batch({"row": batch.column(0).slice(start, len(texts)), "score": p})

    rows = with_texts(docs, keep)
    scored = rows.mapInArrow(score, T.StructType([rows.schema["row"], T.StructField("score", T.DoubleType())]))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
