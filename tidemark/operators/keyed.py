"""Keyed reduction: one row per key, either arbitrary or the newest version.

``newest_per_key`` is an aggregate of ``max(struct(version-is-null, version, row...))`` grouped by
the key.  Spark plans it as a partial aggregate before the shuffle and a final one after, so a
key that holds a large share of all rows is reduced to one row per map task before it moves:
no task ever receives a whole hot group.  The remaining row fields break ties, so the choice
among rows tied on the version is the same on every run; a NULL version counts as newest.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.records import BATCH_ID, COLUMNS, KEY, VERSION


def newest_per_key(
    df: DataFrame,
    keys: Sequence[str] = (KEY,),
    version: str = VERSION,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Keep, per ``keys``, the whole row with the greatest ``version`` (NULL greatest).

    ``columns`` are the output columns (default: all of ``df``); keys are kept in place.
    """
    cols = list(columns) if columns is not None else list(df.columns)
    others = [c for c in cols if c not in keys]
    winner = F.max(
        F.struct(
            F.col(version).isNull().alias("_null_version"),
            F.col(version).alias("_version"),
            *[F.col(c) for c in others],
        )
    ).alias("_w")
    reduced = df.groupBy(*keys).agg(winner)
    return reduced.select(*[F.col(c) if c in keys else F.col("_w")[c].alias(c) for c in cols])


def latest_per_key(staging: DataFrame) -> DataFrame:
    """The delta a merge applies: the newest staged record per key, without batch_id."""
    return newest_per_key(staging, (KEY,), VERSION, COLUMNS)


def latest_per_key_per_batch(batch: DataFrame) -> DataFrame:
    """The newest record per key within each batch_id, batch_id kept."""
    return newest_per_key(batch, (BATCH_ID, KEY), VERSION, COLUMNS + [BATCH_ID])


def dedup_by_key(batch: DataFrame, keys: Sequence[str] = (BATCH_ID, KEY)) -> DataFrame:
    """One arbitrary row per key within each batch, ignoring the version."""
    return batch.dropDuplicates(list(keys))


def newer(a: Column, b: Column) -> Column:
    """``a`` is strictly newer than ``b`` when NULL counts as the newest version."""
    return (a.isNull() & b.isNotNull()) | (a.isNotNull() & b.isNotNull() & (a > b))
