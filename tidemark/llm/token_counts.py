"""Token counts per document from a two-tier lookup of piece lengths.

Tier one is a compact hash table of the most frequent pieces and their token counts, broadcast to
every task.  Tier two is each worker's own bounded cache, filled by encoding pieces on their first
sight.  Nothing about pieces is shuffled, so a common word costs no more than a rare one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.hashtable import HashTable
from tidemark.llm.pretokens import chunks, encoder


def _most_frequent(parts: list[np.ndarray], keep: int) -> np.ndarray:
    """Columns of key, tokens and times, added up by key and cut to the `keep` most frequent."""
    key, tokens, times = np.concatenate(parts, axis=1)
    key, first, place = np.unique(key, return_index=True, return_inverse=True)
    times = np.bincount(place, times, len(key)).astype(np.int64)
    top = np.argsort(-times, kind="stable")[:keep]
    return np.stack([key[top], tokens[first][top], times[top]])


def frequent_pieces(docs: DataFrame, tokenizer: str, keep: int = 1 << 16, keep_per_task: int = 1 << 14) -> HashTable:
    """Token counts of the most frequent pieces of all documents, `keep` at most.

    Each task sums up its documents in a list of bounded size and hands over its `keep_per_task`
    most frequent pieces.  The table only saves work; a piece that it lacks is encoded by the worker.
    """

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, rows = [np.zeros((3, 0), np.int64)], 0
        for batch in batches:
            for _, texts in chunks(batch.column(0)):
                keys, lengths = encoder(tokenizer).lengths(texts)
                held.append(_most_frequent([np.stack([keys.view(np.int64), lengths, np.ones_like(lengths)])], len(keys)))
                rows += held[-1].shape[1]
                if rows > 16 * keep_per_task:
                    held = [_most_frequent(held, 8 * keep_per_task)]
                    rows = held[0].shape[1]
        key, tokens, times = _most_frequent(held, keep_per_task)
        yield pa.record_batch({"key": key, "tokens": tokens, "times": times})

    found = (
        docs.select("text")
        .mapInArrow(pieces, "key long, tokens long, times long")
        .groupBy("key").agg(F.first("tokens").alias("tokens"), F.sum("times").alias("times"))
        .orderBy(F.desc("times"), "key").limit(keep)
        .select("key", "tokens").toPandas()
    )
    table = HashTable(17)
    table.add(found["key"].to_numpy(np.int64).view(np.uint64), found["tokens"].to_numpy(np.int64))
    return table


def count_tokens(docs: DataFrame, tokenizer: str, limit: int = 1024) -> DataFrame:
    """doc_id, n_bytes, n_tokens and over_limit (n_tokens > limit) for every row of `docs`.

    Counts equal the tokenizers library's own, without added special tokens.  A null text counts
    as empty; repeated rows each give a row; other columns are ignored.
    """
    frequent = docs.sparkSession.sparkContext.broadcast(frequent_pieces(docs, tokenizer))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1)
            sizes = pc.fill_null(pc.binary_length(texts), 0).cast(pa.int64())
            counts = [encoder(tokenizer).count(part, frequent.value) for _, part in chunks(texts)]
            yield pa.record_batch({
                "doc_id": batch.column(0), "n_bytes": sizes,
                "n_tokens": np.concatenate([np.zeros(0, np.int64), *counts]),
            })

    counted = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(count, "doc_id long, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
