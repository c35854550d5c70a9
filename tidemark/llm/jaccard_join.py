"""Groups of documents whose word shingles overlap, from a blocked sparse matrix product.

Rows of the matrix are distinct shingle sets, columns are shingles; a product of the matrix with
its transpose counts the shingles that two sets share.  It is computed in blocks of columns, each
in a task of its own, on as few columns per set as the similarity bound allows: with shingles in a
fixed order, two similar sets must share several of the first ones.  Counts are added up over the
blocks, pairs below the bound that follows from their sizes are discarded, and the rest are
compared whole.

The order is by hash at first, which rules out most sets, and then by rarity, so that passages
shared by many unlike documents hardly enter the product.  Any order gives the same groups.

Only connected groups are asked for, so a first product pairs each set with one well-connected set
per column, and a second one pairs only sets that are still in different groups.  Large groups of
near copies thus cost a number of pairs in proportion to their size.

Each set carries a sketch of 2048 bits, the parities of its shingles' counts in as many buckets.  Two
sets differ in at least as many shingles as their sketches differ in bits, so copies that lie just
below the similarity bound are told apart before their pairs are counted.  The sketches of very many
sets are folded to 256 bits, as they then have to be shuffled with the columns.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.components import connected_components
from tidemark.llm.groups import ranges, whole_groups
from tidemark.llm.hashtable import HashTable
from tidemark.llm.pretokens import chunks
from tidemark.llm.shingles import shingle_sets
from tidemark.workspace import new_folder

COMMON = 4
BROADCAST_ROWS = 1 << 20
BROADCAST_SKETCHES = 1 << 18
_SKETCH = [f"bits{i}" for i in range(32)]
_FOLDED = 4
_CHARS = 250_000  # how much text a worker takes apart at a time
_PAIRS = "a long, b long, a_size int, b_size int, times int"


def _shared(size, percent: int):
    """Shingles among the first ones that a set of this size must share with any similar set of at least its size."""
    return size * (100 - percent) // 300 + 1


def _first(size: int, percent: int) -> int:
    """How many of its first shingles a set of this size enters into the product."""
    return min(size, size - -(-size * percent // 100) + _shared(size, percent))


def _fingerprint(shingles: np.ndarray) -> int:
    mixed = (shingles ^ (shingles >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    return int(np.add.reduce(mixed ^ (mixed >> np.uint64(29))).view(np.int64)) if len(shingles) else 0


def _sketch(shingles: np.ndarray) -> np.ndarray:
    """Parity of the number of shingles in each of 2048 buckets, as 32 integers."""
    bits = 64 * len(_SKETCH)
    bucket = ((shingles >> np.uint64(8)) % np.uint64(bits)).astype(np.int64)
    return np.packbits(np.bincount(bucket, minlength=bits) % 2 == 1).view(np.int64)


def _folded(sketches: DataFrame) -> DataFrame:
    """The same with a sketch of 256 buckets, each the union of eight."""
    words = [reduce(Column.bitwiseXOR, map(F.col, _SKETCH[i::_FOLDED])).alias(_SKETCH[i]) for i in range(_FOLDED)]
    return sketches.select("set", "rank", *words)


def _sets(width: int, percent: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Size and fingerprint of each text's set; its first shingles go with the first text that has the set in a task.

    Rows without a size list the shingles that COMMON or more of a task's sets share, with their counts.
    """

    def common(held: list[np.ndarray]) -> pa.RecordBatch:
        every = np.concatenate(held)
        held.clear()
        every.sort()
        # In order, a shingle that comes n times equals the one COMMON - 1 places on n - COMMON + 1 times.
        shingles, more = np.unique(every[: 1 - COMMON][every[: 1 - COMMON] == every[COMMON - 1 :]], return_counts=True)
        times = more.astype(np.int64) + COMMON - 1
        return pa.RecordBatch.from_arrays(
            [pa.nulls(1, pa.int64()), pa.nulls(1, pa.int32()), pa.nulls(1, pa.int64()), pa.array([shingles.tobytes()]), pa.array([times.tobytes()])],
            names=["doc_id", "size", "set", "first", "times"],
        )

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        held: list[np.ndarray] = []
        for batch in batches:
            for start, texts in chunks(batch.column(1), _CHARS):
                found = shingle_sets(texts, width)
                prints = [_fingerprint(s) for s in found]
                first = []
                for one, key in zip(found, prints):
                    new = key not in seen and len(one)
                    first.append(one[: _first(len(one), percent)].tobytes() if new else None)
                    if new:
                        held.append(one)
                    seen.add(key)
                yield pa.record_batch({
                    "doc_id": batch.column(0).slice(start, len(texts)), "size": pa.array(map(len, found), pa.int32()),
                    "set": pa.array(prints, pa.int64()), "first": pa.array(first, pa.binary()), "times": pa.nulls(len(texts), pa.binary()),
                })
                if sum(map(len, held)) > 4_000_000:
                    yield common(held)
        if held:
            yield common(held)

    return sets


def _common(sets: DataFrame, most: int = 1 << 18) -> HashTable:
    """How often the most common shingles occur, from the tasks' own counts."""

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shingles, times in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                yield pa.record_batch({"shingle": np.frombuffer(shingles, np.int64), "times": np.frombuffer(times, np.int64)})

    found = sets.where("size is null").select("first", "times").mapInArrow(listed, "shingle long, times long")
    found = found.groupBy("shingle").agg(F.sum("times").alias("times")).orderBy(F.desc("times"), "shingle").limit(most).toPandas()
    table = HashTable(10)
    table.add(found["shingle"].to_numpy(np.int64).view(np.uint64), found["times"].to_numpy(np.int64))
    return table


def _columns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each set and first shingle."""
    for batch in batches:
        values = [np.frombuffer(v, np.int64) for v in batch.column("first").to_pylist()]
        times = np.fromiter(map(len, values), np.int64, len(values))
        for low in range(0, len(values), 1000):
            part, n = slice(low, low + 1000), times[low : low + 1000]
            yield pa.record_batch({
                "shingle": np.concatenate(values[part]), "set": np.repeat(batch.column("set").to_numpy()[part], n),
                "size": np.repeat(batch.column("size").to_numpy()[part], n),
            })


def _in_company(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of columns that at least two sets share, once each."""
    for rows, _ in whole_groups(batches, ["shingle"]):
        shingle, key = rows["shingle"], rows["set"]
        new = np.ones(len(key), bool)
        new[1:] = (shingle[1:] != shingle[:-1]) | (key[1:] != key[:-1])
        shingle, key, size = shingle[new], key[new], rows["size"][new]
        same = shingle[1:] == shingle[:-1]
        keep = np.append(same, False) | np.append(False, same)
        yield pa.record_batch({"shingle": shingle[keep], "set": key[keep], "size": size[keep]})


def _count(a: np.ndarray, b: np.ndarray, rows: dict[str, np.ndarray], percent: int) -> pa.RecordBatch:
    """Pairs of row numbers as pairs of sets (smaller key first) with how often they occur, if their sizes and sketches allow a link."""
    key, sizes = rows["set"], rows["size"]
    small, large = np.minimum(sizes[a], sizes[b]).astype(np.int64), np.maximum(sizes[a], sizes[b])
    fits = (100 * small >= percent * large.astype(np.int64)) & (key[a] != key[b])
    a, b = a[fits], b[fits]
    total = sizes[a].astype(np.int64) + sizes[b]
    most = total - -(-2 * percent * total // (100 + percent))
    for name in _SKETCH:
        if name in rows:
            most = most - np.bitwise_count((rows[name][a] ^ rows[name][b]).view(np.uint64))
            fits = most >= 0
            a, b, most = a[fits], b[fits], most[fits]
    a, b = np.where(key[a] < key[b], a, b), np.where(key[a] < key[b], b, a)
    order = np.lexsort((key[b], key[a]))
    a, b = a[order], b[order]
    new = np.ones(len(a), bool)
    new[1:] = (key[a[1:]] != key[a[:-1]]) | (key[b[1:]] != key[b[:-1]])
    at = np.flatnonzero(new)
    times = np.diff(np.append(at, len(a))).astype(np.int32)
    a, b = a[at], b[at]
    return pa.record_batch({"a": key[a], "b": key[b], "a_size": sizes[a], "b_size": sizes[b], "times": times})


def _with_leader(percent: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, begin in whole_groups(batches, ["shingle"]):
            yield _count(np.repeat(begin[:-1], np.diff(begin)), np.arange(begin[-1]), rows, percent)

    return pairs


def _across(percent: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, begin in whole_groups(batches, ["shingle"]):
            end = np.repeat(begin[1:], np.diff(begin))
            group = rows["component"]
            last = np.flatnonzero(np.append(group[1:] != group[:-1], True) | np.isin(np.arange(1, len(group) + 1), begin))
            own = last[np.searchsorted(last, np.arange(len(group)))] + 1
            for a, b in ranges(own, end):
                yield _count(a, b, rows, percent)

    return pairs


def _compare(percent: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column("a_all"), batch.column("b_all")):
                x, y = (np.frombuffer(v.as_buffer(), np.uint64) for v in (x, y))
                both = int((y[np.minimum(np.searchsorted(y, x), len(y) - 1)] == x).sum())
                keep.append(100 * both >= percent * (len(x) + len(y) - both))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return compare


def small(ids: DataFrame) -> DataFrame:
    """Sent to every task if few enough, else left to a shuffled join."""
    return F.broadcast(ids) if ids.count() <= BROADCAST_ROWS else ids


def similar_groups(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """doc_id, n_shingles and component_id for every row of `docs`.

    Two documents are linked when their sets of `width`-word shingles have a Jaccard similarity of
    at least `percent` / 100; component_id is the smallest doc_id reachable by links, itself
    included.  Words are split at ASCII white space, with A-Z in lower case.  Fewer words than
    `width` form one shingle; a null text or one without words has none and is linked with nothing.
    Repeated rows each give a row; other columns are ignored.
    """
    spark = docs.sparkSession
    folder = new_folder(spark, "similar-groups")
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    schema = "doc_id long, size int, set long, first binary, times binary"
    docs.mapInArrow(_sets(width, percent), schema).write.parquet(f"{folder}/sets")
    made = spark.read.parquet(f"{folder}/sets")
    sets = made.where("size is not null").drop("times")
    common = spark.sparkContext.broadcast(_common(made))

    def least(size: Column) -> Column:
        return F.floor(F.ceil(size * percent / 100) * (100 - percent) / 300) + 1

    def in_company(firsts: DataFrame) -> DataFrame:
        entered = firsts.select("set", "size", "first").mapInArrow(_columns, "shingle long, set long, size int")
        return entered.repartition("shingle").sortWithinPartitions("shingle", "set").mapInArrow(_in_company, "shingle long, set long, size int")

    def likely(columns: DataFrame) -> DataFrame:
        shared = columns.groupBy("set", "size").agg(F.count("*").alias("shared")).where(F.col("shared") >= least(F.col("size")))
        return shared.select("set", (F.col("shared") / F.col("size")).alias("rank"))

    one_each = sets.where("size > 0").groupBy("set").agg(F.min("doc_id").alias("first_id"))
    wanted = likely(in_company(sets.where("first is not null"))).join(one_each, "set").select("first_id").distinct().checkpoint()
    texts = docs.join(small(wanted), docs["doc_id"].eqNullSafe(wanted["first_id"]), "left_semi")

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, part in chunks(batch.column(1), _CHARS):
                found = [s for s in shingle_sets(part, width) if len(s)]
                sketches = np.array([_sketch(s) for s in found], np.int64).reshape(-1, len(_SKETCH))
                first = [s[np.argsort(common.value.get(s), kind="stable")[: _first(len(s), percent)]] for s in found]
                yield pa.record_batch({
                    "set": pa.array([_fingerprint(s) for s in found], pa.int64()), "size": pa.array(map(len, found), pa.int32()),
                    "first": pa.array([s.tobytes() for s in first], pa.binary()), "all": pa.array([s.tobytes() for s in found], pa.binary()),
                    **dict(zip(_SKETCH, map(pa.array, sketches.T.copy()))),
                })

    texts.mapInArrow(whole, f"set long, size int, first binary, all binary, {' long, '.join(_SKETCH)} long").write.parquet(f"{folder}/whole")
    incidence = spark.read.parquet(f"{folder}/whole")
    columns = in_company(incidence).checkpoint()
    ranked = likely(columns).join(incidence.select("set", *_SKETCH).dropDuplicates(["set"]), "set").checkpoint()
    columns = columns.join(small(ranked.select("set")), "set", "left_semi")
    few = ranked.count() <= BROADCAST_SKETCHES

    def by_shingle(rows: DataFrame) -> DataFrame:
        """Rows with the rank and sketch of their sets, those of a shingle in one task."""
        if few:
            return rows.repartition("shingle").join(F.broadcast(ranked), "set")
        return rows.join(_folded(ranked), "set").repartition("shingle")

    def unentered(size: Column) -> Column:
        """How many shingles a set of this size keeps out of the product."""
        similar = F.ceil(size * percent / 100)
        return F.greatest(F.lit(0), similar - F.floor(size * (100 - percent) / 300) - 1)

    def links(pairs: DataFrame, complete: bool) -> DataFrame:
        """Pairs that are similar; `complete` says that `times` counts every first shingle that a pair shares.

        Of two sets, one has its last first shingle earlier in the order.  All that they share up to there
        is counted then, and what they share beyond it is no more than that set keeps out of the product.
        """
        counted = pairs.groupBy("a", "b", "a_size", "b_size").agg(F.sum("times").alias("times"))
        enough = F.col("times") >= least(F.greatest("a_size", "b_size"))
        if complete:
            most = F.col("times") + F.greatest(unentered(F.col("a_size")), unentered(F.col("b_size")))
            enough &= most * (100 + percent) >= (F.col("a_size") + F.col("b_size")) * percent
        found = counted.where(enough).select("a", "b").checkpoint()
        # Only the sets that are compared are shuffled.
        compared = small(found.select(F.explode(F.array("a", "b")).alias("set")).distinct())
        whole = incidence.select("set", "all").join(compared, "set", "left_semi")
        return (
            found.join(whole.toDF("a", "a_all"), "a").join(whole.toDF("b", "b_all"), "b")
            .mapInArrow(_compare(percent), "a long, b long").checkpoint()
        )

    near = links(
        by_shingle(columns).sortWithinPartitions("shingle", F.desc("rank"), "set").drop("rank")
        .mapInArrow(_with_leader(percent), _PAIRS),
        complete=False,
    )
    joined = connected_components(near).withColumnRenamed("id", "set")
    rest = links(
        by_shingle(columns.join(small(joined), "set", "left").withColumn("component", F.coalesce("component", "set")))
        .sortWithinPartitions("shingle", "component", "set").drop("rank").mapInArrow(_across(percent), _PAIRS),
        complete=True,
    )
    if not rest.isEmpty():
        joined = connected_components(near.unionAll(rest)).withColumnRenamed("id", "set")
    named = one_each.join(joined, "set").select("set", "component", "first_id")
    smallest = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    label = one_each.join(named.join(smallest, "component").select("set", "component_id"), "set", "left")
    label = label.select("set", F.coalesce("component_id", "first_id").alias("component_id"))
    out = sets.select("doc_id", F.col("size").cast("long").alias("n_shingles"), F.when(F.col("size") > 0, F.col("set")).alias("set"))
    return out.join(label, "set", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
