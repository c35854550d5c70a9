"""Creating the main, staging and cursor tables, and reading their metadata.

Main is one row per key; its location is switched to a newly written snapshot folder on each
merge (``tidemark.tables.snapshots``).  Staging has main's columns plus ``batch_id`` and is
partitioned by it, so a batch is written, replaced and dropped as one partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tidemark.records import BATCH_ID, KEY, record_schema

CURSOR_SCHEMA = T.StructType([
    T.StructField("job_name", T.StringType()),
    T.StructField("last_crawl_time", T.TimestampType()),
])


def _ddl(schema: T.StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString().upper()}" for f in schema.fields)


DEFAULT_MAIN_BUCKETS = 16

# An overwriting insert into a table with this option replaces only the partitions that it writes.
REPLACE_PARTITIONS = "OPTIONS (partitionOverwriteMode 'dynamic')"


def create_tables(spark: SparkSession, main: str, staging: str, main_buckets: int = DEFAULT_MAIN_BUCKETS) -> None:
    """Create main (keyed by soDangKy) and staging (main's columns plus batch_id, partitioned by
    it, no key) if they are absent.  Existing tables and their rows are left untouched.

    Main is bucketed and sorted by the key into ``main_buckets`` buckets, so the merge's join
    with a delta, and the key check, read main without shuffling it; size the bucket count so a
    bucket fits one task (for example 1,024 or more for a multi-terabyte main).
    """
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {main} ({_ddl(record_schema())}) USING parquet "
        f"CLUSTERED BY (`{KEY}`) SORTED BY (`{KEY}`) INTO {int(main_buckets)} BUCKETS "
        f"TBLPROPERTIES ('primary_key' = '{KEY}')"
    )
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {staging} ({_ddl(record_schema())}, `{BATCH_ID}` BIGINT) USING parquet "
        f"{REPLACE_PARTITIONS} PARTITIONED BY (`{BATCH_ID}`) TBLPROPERTIES ('not_null' = '{KEY}')"
    )


def create_cursor_table(spark: SparkSession, name: str) -> None:
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({_ddl(CURSOR_SCHEMA)}) USING parquet "
        f"TBLPROPERTIES ('primary_key' = 'job_name')"
    )


def _describe(spark: SparkSession, table: str) -> dict[str, str]:
    return {r["col_name"]: r["data_type"] for r in spark.sql(f"DESCRIBE TABLE EXTENDED {table}").collect()}


def table_location(spark: SparkSession, table: str) -> str:
    return _describe(spark, table)["Location"]


def table_properties(spark: SparkSession, table: str) -> dict[str, str]:
    return {r["key"]: r["value"] for r in spark.sql(f"SHOW TBLPROPERTIES {table}").collect()}


def set_properties(spark: SparkSession, table: str, values: dict[str, str]) -> None:
    pairs = ", ".join(f"'{k}' = '{v}'" for k, v in values.items())
    spark.sql(f"ALTER TABLE {table} SET TBLPROPERTIES ({pairs})")


def _names(text: str) -> list[str]:
    return [n.strip().strip("`") for n in text.strip("[]").split(",") if n.strip()]


def bucket_spec(spark: SparkSession, table: str) -> tuple[int, list[str], list[str]] | None:
    """(bucket count, bucket columns, sort columns) of a bucketed table, else None."""
    info = _describe(spark, table)
    if "Num Buckets" not in info:
        return None
    return int(info["Num Buckets"]), _names(info.get("Bucket Columns", "")), _names(info.get("Sort Columns", ""))


def replaces_partitions(spark: SparkSession, table: str) -> bool:
    """Whether the table was created with ``REPLACE_PARTITIONS``."""
    return "partitionOverwriteMode=dynamic" in _describe(spark, table).get("Storage Properties", "")


def table_columns(spark: SparkSession, table: str) -> list[tuple[str, str]]:
    """(column_name, data_type) in table order."""
    return [(f.name, f.dataType.simpleString()) for f in spark.table(table).schema.fields]


def batch_ids(spark: SparkSession, staging: str) -> list[int]:
    """The batch ids present in staging, from the catalog's partition list (no data scan)."""
    parts = spark.sql(f"SHOW PARTITIONS {staging}").collect()
    ids = []
    for row in parts:
        for piece in row[0].split("/"):
            name, _, value = piece.partition("=")
            if name == BATCH_ID:
                ids.append(int(value))
    return sorted(ids)


LAST_DROPPED, STREAM, STREAM_START = "last_dropped_batch", "stream", "stream_first_batch"


def first_batch_id(spark: SparkSession, staging: str, stream: str, rejects: Sequence[str] = ()) -> int:
    """The staging batch id of the first micro-batch of ``stream``, the id that its checkpoint keeps.

    A stream with a new checkpoint counts from 0 again, so it starts above every id that staging or
    its ``rejects`` tables hold or that was dropped from staging.  One stream at a time may write.
    """
    known = table_properties(spark, staging)
    if known.get(STREAM) == stream:
        return int(known[STREAM_START])
    used = [int(known.get(LAST_DROPPED, -1))] + [b for t in (staging, *rejects) for b in batch_ids(spark, t)[-1:]]
    set_properties(spark, staging, {STREAM: stream, STREAM_START: str(max(used) + 1)})
    return max(used) + 1


def drop_batches(spark: SparkSession, staging: str, ids: list[int], chunk: int = 500) -> None:
    """Drop exactly these batch partitions from staging, noting the highest id so that none is used again."""
    if ids:
        last = int(table_properties(spark, staging).get(LAST_DROPPED, -1))
        set_properties(spark, staging, {LAST_DROPPED: str(max(last, *ids))})
    for start in range(0, len(ids), chunk):
        specs = ", ".join(f"PARTITION (`{BATCH_ID}` = {int(b)})" for b in ids[start:start + chunk])
        spark.sql(f"ALTER TABLE {staging} DROP IF EXISTS {specs}")


def align_to_buckets(spark: SparkSession, table: str, rows: DataFrame) -> DataFrame:
    """Hash ``rows`` into ``table``'s buckets when the table is bucketed.

    Spark writes bucketed files without shuffling, so rows spread over many tasks would give
    every task a file in every bucket; hashed first, each task holds exactly one bucket.  A join
    with the table's own bucketed scan then needs no shuffle on the table's side either.
    """
    spec = bucket_spec(spark, table)
    if spec is None:
        return rows
    n, cols, _ = spec
    return rows.repartition(n, *cols)
