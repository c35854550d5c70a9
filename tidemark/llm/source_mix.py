"""Mixing sources to target shares by entropy balancing.

Every document gets a rate, the times it is to be taken.  Of all rates that give each source its
target of words, those that depart least from taking each document once, by relative entropy, are
exponential in the document's size: exp(multiplier * size), with at most `most` copies.  The
sources' multipliers solve a convex dual problem by Newton steps; each step is one aggregate over
the distinct sizes of each source.  Rates are then rounded to whole copies, from the longest documents to
the shortest, where each size makes up for what the rounding of longer ones left over.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.workspace import new_folder

WORD = r"[^\x20\x09-\x0D]+"
_STEPS = 60
_PART = 10_000


def source_targets(sources: DataFrame, weights: Sequence[float], share: float, most: int) -> DataFrame:
    """Adds the target words of each source to (source_key, source_size).

    Sources in order of their key take the weights in turn and share `share` times all words, up to
    `most` times their own size; what one cannot take goes to the others by weight.
    """
    number = F.row_number().over(Window.orderBy("source_key")) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (number % len(weights) + 1).cast("int"))
    full = F.col("source_size") * float(most)
    # Sources fill up in this order as the common level of words per weight rises; the first that does not sets it.
    order = Window.orderBy("fills_at", "source_key")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    rest = order.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    budget = F.sum("source_size").over(everything) * share
    filled = F.coalesce(F.sum(full).over(before), F.lit(0.0))
    ranked = sources.withColumn("weight", weight).withColumn("fills_at", full / F.col("weight")).select(
        "*", budget.alias("budget"), filled.alias("filled"), F.sum("weight").over(rest).alias("open_weight"))
    is_full = F.col("filled") + F.col("fills_at") * F.col("open_weight") <= F.col("budget")
    level = F.max(F.when(~is_full, (F.col("budget") - F.col("filled")) / F.col("open_weight"))).over(everything)
    return ranked.select("source_key", "source_size", F.when(is_full, full).otherwise(level * F.col("weight")).alias("target"))


def _rate(multiplier: Column, size: Column, most: int) -> Column:
    return F.least(F.lit(float(most)), F.exp(F.least(multiplier * size, F.lit(math.log(most) + 1))))


def solve_multipliers(cells: DataFrame, targets: DataFrame, most: int, near: float = 1e-6) -> DataFrame:
    """The multiplier of each source with words: (source_key, multiplier, target).

    Newton steps on the logarithm of the words taken.  Each source keeps the bounds between which its solution lies, and
    halves them where a step would leave them or where every document has reached `most` copies.
    """
    spark = cells.sparkSession
    ratio = F.log(F.col("target") / F.col("source_size"))
    state = targets.where("target > 0").select(
        "source_key", "target", F.lit(0.0).alias("multiplier"), F.least(ratio, F.lit(0.0)).alias("low"),
        F.when(ratio > 0, math.log(most)).otherwise(0.0).alias("high"))
    words = cells.where("size > 0")
    folder = new_folder(spark, "mix-multipliers")
    for step in range(_STEPS):
        rate = _rate(F.col("multiplier"), F.col("size"), most)
        taken = F.col("documents") * F.col("size") * rate
        sums = words.join(state, "source_key").groupBy("source_key", "target", "multiplier", "low", "high").agg(
            F.sum(taken).alias("taken"), F.sum(F.when(rate < most, taken * F.col("size")).otherwise(0.0)).alias("slope"))
        over = F.col("taken") > F.col("target")
        low = F.when(over, F.col("low")).otherwise(F.col("multiplier"))
        high = F.when(over, F.col("multiplier")).otherwise(F.col("high"))
        newton = F.col("multiplier") - F.try_divide(F.log(F.col("taken") / F.col("target")) * F.col("taken"), F.col("slope"))
        done = F.abs(F.col("taken") - F.col("target")) <= near * F.col("target")
        following = F.when(done, F.col("multiplier")).when((newton > low) & (newton < high), newton).otherwise((low + high) / 2)
        sums.select("source_key", "target", following.alias("multiplier"), low.alias("low"), high.alias("high"),
                    done.alias("done")).write.parquet(f"{folder}/{step}")
        state = spark.read.parquet(f"{folder}/{step}")
        if not state.where("not done").limit(1).count():
            break
    return state.select("source_key", "multiplier", "target")


def round_copies(cells: DataFrame, multipliers: DataFrame, most: int) -> DataFrame:
    """Whole copies for the documents of each source and size together: (source_key, size, documents, copies).

    A source's distinct sizes go through one task; they are far fewer than its documents.
    """
    def one_source(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("size", ascending=False)
        left, copies = 0.0, []
        for size, documents, rate in zip(rows["size"].tolist(), rows["documents"].tolist(), rows["rate"].tolist()):
            due = rate * documents * size + left
            copies.append(min(max(round(due / size), 0), most * documents) if size else documents)
            left = due - copies[-1] * size
        return rows.assign(copies=copies)[["source_key", "size", "documents", "copies"]]

    rate = F.coalesce(_rate(F.col("multiplier"), F.col("size"), most), F.lit(1.0))
    rated = cells.join(multipliers, "source_key", "left").select("source_key", "size", "documents", rate.alias("rate"))
    return rated.groupBy("source_key").applyInPandas(one_source, "source_key string, size long, documents long, copies long")


def mix_sources(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, most: int = 2) -> DataFrame:
    """How often to take each document so that the sources meet their targets.

    `docs` has doc_id, text and source; one row comes back per row, with size (its words), source_size,
    target (its source's words in the mix), copies (0 to `most`) and taken (copies * size).
    Null source is a source of its own, last in order.  Null and empty texts have size 0 and are taken once.
    Equal rows may get different copies, but reruns give the same rows.  An empty table gives no rows.
    """
    spark, folder = docs.sparkSession, new_folder(docs.sparkSession, "mix")
    # A text key that orders as the source does and is never null.
    key = F.when(F.col("source").isNull(), "1").otherwise(F.concat(F.lit("0"), "source"))
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    docs.select("doc_id", key.alias("source_key"), size.alias("size"), F.xxhash64("doc_id", "text").alias("place")).write.parquet(f"{folder}/sizes")
    sized = spark.read.parquet(f"{folder}/sizes")
    sized.groupBy("source_key", "size").agg(F.count("*").alias("documents")).write.parquet(f"{folder}/cells")
    cells = spark.read.parquet(f"{folder}/cells")
    sources = cells.groupBy("source_key").agg(F.sum(F.col("size") * F.col("documents")).alias("source_size"))
    source_targets(sources, weights, share, most).write.parquet(f"{folder}/targets")
    targets = spark.read.parquet(f"{folder}/targets")
    round_copies(cells, solve_multipliers(cells, targets, most), most).write.parquet(f"{folder}/copies")
    copies = spark.read.parquet(f"{folder}/copies")

    # Documents of one source and size differ by at most one copy; a hash decides which get it.  Their
    # ranks are counted in parts, so that no group of equal sizes has to be sorted in one task.
    part = F.pmod("place", F.ceil(F.col("documents") / _PART))
    placed = sized.join(copies, ["source_key", "size"]).withColumn("part", part)
    parts = placed.where(F.col("documents") > _PART).groupBy("source_key", "size", "part").agg(F.count("*").alias("in_part"))
    before = Window.partitionBy("source_key", "size").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("source_key", "size", "part", F.sum("in_part").over(before).alias("before"))
    rank = F.row_number().over(Window.partitionBy("source_key", "size", "part").orderBy("place", "doc_id"))
    ranked = placed.join(parts, ["source_key", "size", "part"], "left").withColumn("rank", F.coalesce("before", F.lit(0)) + rank)
    each = F.expr("copies div documents + if(rank <= copies % documents, 1, 0)")
    return ranked.withColumn("copies", each).join(targets, "source_key").select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "copies")
