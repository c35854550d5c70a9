"""Token files with random access: directly addressable codes.

A segment holds the ids of consecutive documents.  Each id is cut into bytes, lowest first.  Level
k stores the k-th byte of every id that has one, and a bitmap tells which of them continue on the
next level.  A rank directory counts the set bits before each 512-bit block, so token i is found
by one rank per level, without decoding its neighbours.

Segment layout (little-endian): magic ``TDAC``, uint32 levels, uint64 tokens; then per level:
uint64 entries, the bytes, the bitmap (padded to whole blocks), and one uint32 rank per block.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.pretokens import chunks, encoder

BLOCK_BITS = 512
_MAGIC = b"TDAC"
_SEGMENTS = "part int, number int, first_token long, n_tokens long, doc_ids binary, doc_nulls binary, doc_tokens binary, codes binary"


def pack_codes(ids: np.ndarray) -> bytes:
    """One segment from an array of ids below 2**32."""
    levels, left = [], ids.astype(np.uint32)
    while True:
        rest = left >> np.uint32(8)
        more = rest > 0
        bits = np.zeros(-(-max(len(left), 1) // BLOCK_BITS) * BLOCK_BITS, bool)
        bits[: len(left)] = more
        per_block = bits.reshape(-1, BLOCK_BITS).sum(1)
        ranks = (np.cumsum(per_block) - per_block).astype("<u4")
        levels.append(struct.pack("<Q", len(left)) + left.astype(np.uint8).tobytes() + np.packbits(bits, bitorder="little").tobytes() + ranks.tobytes())
        if not more.any():
            return _MAGIC + struct.pack("<IQ", len(levels), len(ids)) + b"".join(levels)
        left = rest[more]


class Codes:
    """Reads a segment in place."""

    def __init__(self, data: bytes | memoryview):
        if bytes(data[:4]) != _MAGIC:
            raise ValueError("not a token segment")
        count, self.size = struct.unpack_from("<IQ", data, 4)
        self.levels, at = [], 16
        for _ in range(count):
            (n,) = struct.unpack_from("<Q", data, at)
            blocks = -(-max(n, 1) // BLOCK_BITS)
            low = np.frombuffer(data, np.uint8, n, at + 8)
            bitmap = np.frombuffer(data, np.uint8, blocks * BLOCK_BITS // 8, at + 8 + n)
            at += 8 + n + len(bitmap)
            self.levels.append((low, bitmap, np.frombuffer(data, np.uint8, blocks * 4, at).view("<u4")))
            at += blocks * 4

    def __len__(self) -> int:
        return self.size

    def __getitem__(self, i: int) -> int:
        """Token i."""
        if not 0 <= i < self.size:
            raise IndexError(i)
        value = 0
        for level, (low, bitmap, ranks) in enumerate(self.levels):
            value |= int(low[i]) << 8 * level
            byte, bit = divmod(i, 8)
            if not bitmap[byte] >> bit & 1:
                break
            block = i // BLOCK_BITS
            before = int.from_bytes(bitmap[block * BLOCK_BITS // 8 : byte + 1].tobytes(), "little")
            before &= (1 << i - block * BLOCK_BITS) - 1
            i = int(ranks[block]) + before.bit_count()
        return value

    def all(self) -> np.ndarray:
        """Every token in order."""
        value = np.zeros(0, np.uint32)
        for low, bitmap, _ in reversed(self.levels):
            here = low.astype(np.uint32)
            more = np.unpackbits(bitmap, count=len(low), bitorder="little").view(bool)
            here[more] |= value << np.uint32(8)
            value = here
        return value


def write_token_files(docs: DataFrame, tokenizer: str, path: str, end_id: int, segment_tokens: int = 1 << 20) -> None:
    """Writes the ids of every document, in ascending doc_id order, to a folder of segments.

    Each document's ids are followed by end_id.  A null text is empty, a null doc_id comes first,
    rows that share a doc_id follow each other in text order; other columns are ignored.  A
    segment closes at about `segment_tokens` tokens and holds whole documents.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        docs_held, counts_held, ids_held, held, number, first = [], [], [], 0, 0, 0

        def segment() -> pa.RecordBatch:
            names, counts, ids = pa.concat_arrays(docs_held), np.concatenate(counts_held), np.concatenate(ids_held)
            return pa.RecordBatch.from_pylist([{
                "part": part, "number": number, "first_token": first, "n_tokens": len(ids),
                "doc_ids": names.fill_null(0).to_numpy().astype("<i8").tobytes(),
                "doc_nulls": np.packbits(names.is_null().to_numpy(zero_copy_only=False)).tobytes(),
                "doc_tokens": counts.astype("<i8").tobytes(), "codes": pack_codes(ids),
            }], schema=pa.schema([("part", pa.int32()), ("number", pa.int32()), ("first_token", pa.int64()), ("n_tokens", pa.int64()), *((c, pa.binary()) for c in ("doc_ids", "doc_nulls", "doc_tokens", "codes"))]))

        for batch in batches:
            for start, texts in chunks(batch.column(1)):
                encoded = encoder(tokenizer).encode(texts, end_id)
                docs_held.append(batch.column(0).slice(start, len(texts)))
                counts_held.append(encoded.counts)
                ids_held.append(encoded.ids)
                held += len(encoded.ids)
                if held >= segment_tokens:
                    yield segment()
                    docs_held, counts_held, ids_held, held, number, first = [], [], [], 0, number + 1, first + held
        if docs_held:
            yield segment()

    (
        docs.select(F.col("doc_id").cast("long"), "text")
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
        .mapInArrow(encode, _SEGMENTS)
        .write.parquet(path)
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per document of the files: doc_id, start (ids of all documents before it), ids (little-endian uint32)."""
    segments = spark.read.parquet(path)
    totals = sorted(map(tuple, segments.groupBy("part").agg(F.sum("n_tokens")).collect()))
    before, total = {}, 0
    for part, tokens in totals:
        before[part] = total
        total += tokens

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                part, first, names, nulls, tokens, codes = (c[row].as_py() for c in batch.columns)
                names, tokens = np.frombuffer(names, "<i8"), np.frombuffer(tokens, "<i8")
                nulls = np.unpackbits(np.frombuffer(nulls, np.uint8), count=len(names)).view(bool)
                ends = np.cumsum(tokens)
                places = np.append(0, ends * 4).astype(np.int64)
                ids = Codes(codes).all().astype("<u4").tobytes()
                values = pa.Array.from_buffers(pa.large_binary(), len(names), [None, pa.py_buffer(places), pa.py_buffer(ids)])
                yield pa.record_batch({
                    "doc_id": pa.array(names, mask=nulls), "start": before[part] + first + ends - tokens,
                    "ids": values.cast(pa.binary()),
                })

    narrow = segments.select("part", "first_token", "doc_ids", "doc_nulls", "doc_tokens", "codes")
    return narrow.mapInArrow(decode, "doc_id long, start long, ids binary")
