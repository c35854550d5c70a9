"""Comparing main with what the source holds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators.items import item_version
from tidemark.records import KEY, VERSION


def reconcile(main: DataFrame, unwrapped: DataFrame) -> DataFrame:
    """soDangKy, source_version, main_version and status of every key in main or in the source's items.

    Status is not_in_source, not_in_main, unknown (a version is NULL), behind, ahead or current,
    as seen from main.  An item served several times counts once, with its greatest version.
    """
    item = F.col("item")
    source = unwrapped.select(item[KEY].alias(KEY), item_version(item).alias("version")).where(F.col(KEY).isNotNull()).groupBy(KEY).agg(
        F.max("version").alias("source_version"), F.lit(True).alias("_in_source"))
    ours = main.select(KEY, F.col(VERSION).alias("main_version"), F.lit(True).alias("_in_main"))
    theirs, own = F.col("source_version"), F.col("main_version")
    status = (
        F.when(F.col("_in_source").isNull(), "not_in_source")
        .when(F.col("_in_main").isNull(), "not_in_main")
        .when(theirs.isNull() | own.isNull(), "unknown")
        .when(own < theirs, "behind").when(own > theirs, "ahead").otherwise("current")
    )
    return source.join(ours, KEY, "full_outer").select(KEY, "source_version", "main_version", status.alias("status"))
