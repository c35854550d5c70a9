"""Near-duplicate vectors from Euclidean locality-sensitive hashing and exact cosine checks.

Normalised vectors are projected on Gaussian directions, shifted and cut into cells of a fixed
width; the cells of several projections together name a bucket.  Vectors close to each other share
a bucket in at least one of several tables almost surely.  Within a bucket all vectors are compared
by cosine in double precision, tile by tile, so that a bucket of any size is spread over tasks.  A
pair that shares several buckets counts in the first one only.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.components import connected_components
from tidemark.llm.groups import ranges, whole_groups

TILE = 2048
_SEED = 5


def _codes(unit: np.ndarray, tables: int, hashes: int, width: float) -> np.ndarray:
    """The bucket of each row in each table, as 32-bit hashes."""
    rng = np.random.default_rng(_SEED)
    directions = rng.standard_normal((unit.shape[1], tables * hashes))
    cells = np.floor((unit @ directions + rng.uniform(0, width, tables * hashes)) / width).astype(np.int64)
    mix = rng.integers(1, 2**62, hashes) * 2 + 1
    with np.errstate(over="ignore"):
        bucket = (cells.reshape(-1, tables, hashes) * mix).sum(2)
    return ((bucket ^ (bucket >> 29)) * 0x5851F42D4C957F2D >> 32).astype(np.int32)


def _matrix(vectors: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(vectors.to_pylist()), np.float64).reshape(len(vectors), -1)


def similar_vectors(
    vectors: DataFrame, cosine: float = 0.95, tables: int = 28, hashes: int = 14, width: float = 2.0
) -> DataFrame:
    """vec_id, n_links, component_id and kept for every row of `vectors` (columns vec_id and embedding).

    Two vectors are linked when their cosine is at least `cosine`.  n_links counts the other rows
    linked with a row; component_id is the smallest vec_id reachable by links, itself included;
    kept marks the row that has it.  Vectors that are null, empty or zero, or hold a null or a
    non-finite component, are linked with nothing; so are vectors of different lengths with each
    other.  Equal vectors are compared once for all of them.  Other columns are ignored.

    With the defaults two vectors at a cosine of exactly 0.95 meet in a bucket with probability
    0.98, at 0.98 with over 0.9999.  Raise `hashes` and `tables` together for larger corpora.
    """
    x = F.col("embedding").cast("array<double>")
    good = (F.size(x) > 0) & F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))) & F.exists(x, lambda v: v != 0)
    rows = vectors.select(F.col("vec_id").cast("long"), F.when(good, x).alias("vector"))
    rows = rows.withColumn("key", F.when(F.col("vector").isNotNull(), F.sha2(F.array_join(F.transform("vector", lambda v: v.cast("string")), ","), 256)))
    classes = (
        rows.where("key is not null").groupBy("key")
        .agg(F.min("vec_id").alias("id"), F.count("*").alias("rows"), F.first("vector").alias("vector"))
        .withColumn("class", F.xxhash64("key")).checkpoint()
    )

    def buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            sizes = batch.column(2).value_lengths().to_numpy()
            for size in np.unique(sizes):
                of = pa.array(np.flatnonzero(sizes == size))
                unit = batch.column(2).take(of).flatten().to_numpy().reshape(-1, size)
                unit = unit / np.abs(unit).max(1, keepdims=True)  # so that squares neither overflow nor vanish
                unit /= np.linalg.norm(unit, axis=1, keepdims=True)
                codes = _codes(unit, tables, hashes, width)
                data = pa.array([u.tobytes() for u in unit]), pa.array([c.tobytes() for c in codes])
                for table in range(tables):
                    yield pa.record_batch({
                        "bucket": (np.int64(size) << 40) ^ (np.int64(table) << 32) ^ (codes[:, table].astype(np.int64) & 0xFFFFFFFF),
                        "table": np.full(len(unit), table, np.int32), "class": batch.column(0).take(of), "rows": batch.column(1).take(of),
                        "unit": data[0], "codes": data[1],
                    })

    hashed = classes.select("class", "rows", "vector").mapInArrow(
        buckets, "bucket long, table int, class long, rows long, unit binary, codes binary"
    )
    crowds = hashed.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
    tiles = F.ceil(F.col("n") / TILE).cast("int")
    tiled = (
        hashed.join(crowds, "bucket").withColumn("block", F.pmod("class", tiles).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), tiles - 1)))
        .select("bucket", (F.least("block", "other") * 65536 + F.greatest("block", "other")).alias("tile"), "block", "table", "class", "rows", "unit", "codes")
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, begin in whole_groups(batches, ["bucket", "tile"]):
            size = np.fromiter(map(len, table["unit"]), np.int64, len(table["unit"]))
            end = np.repeat(begin[1:], np.diff(begin))
            here = np.arange(len(end))
            for a, b in ranges(here + 1, end, 200_000):
                mixed = table["tile"][a] // 65536 != table["tile"][a] % 65536
                keep = ~mixed | (table["block"][a] != table["block"][b])  # pairs within a block belong to the block's own tile
                keep &= size[a] == size[b]
                yield _links(table, a[keep], b[keep], cosine)

    found = (
        tiled.repartition("bucket", "tile").sortWithinPartitions("bucket", "tile")
        .mapInArrow(compare, "class long, other long, links long").checkpoint()
    )
    joined = connected_components(found.select(F.col("class").alias("a"), F.col("other").alias("b")))
    named = classes.select("key", "class", "id", "rows").join(joined.withColumnRenamed("id", "class"), "class", "left")
    named = named.withColumn("component", F.coalesce("component", "class"))
    smallest = named.groupBy("component").agg(F.min("id").alias("component_id"))
    links = found.groupBy("class").agg(F.sum("links").alias("links"))
    named = named.join(smallest, "component").join(links, "class", "left")
    named = named.select("key", "component_id", (F.col("rows") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"))
    return rows.select("vec_id", "key").join(named, "key", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
        F.col("vec_id").eqNullSafe(F.coalesce("component_id", "vec_id")).alias("kept"),
    )


def _links(table: dict[str, np.ndarray], a: np.ndarray, b: np.ndarray, cosine: float) -> pa.RecordBatch:
    """Per vector the rows that it is linked with, and one link that keeps its linked group together."""
    used, place = np.unique(np.concatenate([a, b]), return_inverse=True)
    if used.size:
        unit, codes = _matrix(pa.array(table["unit"][used])), np.frombuffer(b"".join(table["codes"][used]), np.int32).reshape(len(used), -1)
        i, j = place[: len(a)], place[len(a) :]
        near = np.einsum("ij,ij->i", unit[i], unit[j]) >= cosine
        i, j = i[near], j[near]
        before = np.arange(codes.shape[1]) < table["table"][used][i][:, None]
        new = ~((codes[i] == codes[j]) & before).any(1)
        i, j = i[new], j[new]
    else:
        i = j = np.zeros(0, np.int64)
    rows, key = table["rows"][used], table["class"][used]
    links = np.bincount(i, rows[j], len(used)) + np.bincount(j, rows[i], len(used))
    label = np.arange(len(used))
    while True:
        low = np.minimum(label[i], label[j])
        np.minimum.at(label, label[i], low)
        np.minimum.at(label, label[j], low)
        label = label[label]
        if (label[i] == label[j]).all():
            break
    linked = links > 0
    return pa.record_batch({"class": key[linked], "other": key[label[linked]], "links": links[linked].astype(np.int64)})
