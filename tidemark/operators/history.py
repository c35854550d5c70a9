"""The history of each key, rebuilt from all rows that were ever current: versions as spans of time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.records import KEY, VERSION


def version_spans(rows: DataFrame, key: str = KEY, version: str = VERSION) -> DataFrame:
    """One row per key and version with ``valid_to``, the key's next version, or NULL for its last.

    Of rows that share key and version the greatest is kept, whole.  Rows with a NULL version
    have no place in time and are left out.  Rows are reduced before they are shuffled, and a key's
    versions are put in order day by day, so no task has to hold all versions of one key.
    """
    dated = rows.where(F.col(version).isNotNull())
    rest = [c for c in rows.columns if c not in (key, version)]
    whole = dated.groupBy(key, version).agg(F.max(F.struct(*rest)).alias("_row"))

    day = F.expr(f"unix_micros(`{version}`) div 86400000000")
    versions = dated.select(key, version, day.alias("_day")).distinct()
    days = versions.groupBy(key, "_day").agg(F.min(version).alias("_first"))
    following = days.select(key, "_day", F.lead("_first").over(Window.partitionBy(key).orderBy("_day")).alias("_next_day"))
    in_day = versions.withColumn("_next", F.lead(version).over(Window.partitionBy(key, "_day").orderBy(version)))
    spans = in_day.join(following, [key, "_day"]).select(key, version, F.coalesce("_next", "_next_day").alias("valid_to"))
    return whole.join(spans, [key, version]).select(key, version, "_row.*", "valid_to").select(*rows.columns, "valid_to")
