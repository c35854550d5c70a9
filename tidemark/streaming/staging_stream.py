"""The staging stream: topic messages to typed records to staging, one micro-batch at a time.

Per micro-batch (``foreachBatch``): decode every message's JSON array, give one row per record,
cast the ids, send records with a NULL key to the rejects table, keep the newest record per key
of the batch, and write it as partition ``batch_id`` of staging.  Both writes replace their
batch partition, so when Spark re-runs a batch after a failure the partly written attempt is
replaced whole.  The checkpoint keeps the processed offsets and batch ids, so a restart neither
skips nor repeats messages; a stream with a new checkpoint takes ids above all that were used.
Messages that do not decode go to a table of their own.

There is no watermark or state store: a key's versions are reconciled later, by the drain.
Deduplicating the stream itself by key would suppress every later update to that key.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemark.operators.keyed import latest_per_key_per_batch
from tidemark.operators.messages import typed_records
from tidemark.operators.quality import malformed_messages
from tidemark.records import BATCH_ID, COLUMNS, KEY
from tidemark.streaming.batches import start_batches
from tidemark.tables.catalog import REPLACE_PARTITIONS
from tidemark.tables.staging import append_batch, append_rows_jdbc, create_jdbc_staging, overwrite_partition

REJECT_COLUMNS = ["msg_offset", "pos"] + COLUMNS


def create_rejects_table(spark: SparkSession, name: str) -> None:
    from tidemark.records import record_schema

    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString().upper()}" for f in record_schema().fields)
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} (`msg_offset` BIGINT, `pos` INT, {cols}, `{BATCH_ID}` BIGINT) "
        f"USING parquet {REPLACE_PARTITIONS} PARTITIONED BY (`{BATCH_ID}`)"
    )


MALFORMED_COLUMNS = ["msg_offset", "msg_ts", "problem", "value"]


def create_malformed_table(spark: SparkSession, name: str) -> None:
    """A table for messages that do not decode, with their bytes."""
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} (`msg_offset` BIGINT, `msg_ts` TIMESTAMP, `problem` STRING, `value` BINARY, "
        f"`{BATCH_ID}` BIGINT) USING parquet {REPLACE_PARTITIONS} PARTITIONED BY (`{BATCH_ID}`)"
    )


def stage_batch(messages: DataFrame, batch_id: int, append: Callable[[DataFrame, int], None], rejects: str | None,
                malformed: str | None = None) -> None:
    """Give the rows to stage of one micro-batch of raw messages to ``append``, with ``batch_id``."""
    if malformed is not None:
        overwrite_partition(malformed_messages(messages, "value"), malformed, BATCH_ID, batch_id, MALFORMED_COLUMNS)
    records = typed_records(messages).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        if rejects is not None:
            bad = records.where(F.col(KEY).isNull()).select(*REJECT_COLUMNS)
            overwrite_partition(bad, rejects, BATCH_ID, batch_id, REJECT_COLUMNS)
        good = records.where(F.col(KEY).isNotNull()).select(*COLUMNS).withColumn(
            BATCH_ID, F.lit(int(batch_id)).cast("bigint"))
        append(latest_per_key_per_batch(good).select(*COLUMNS), batch_id)
    finally:
        records.unpersist()


def start_staging_stream(
    messages: DataFrame,
    staging: str,
    checkpoint: str,
    rejects: str | None = None,
    available_now: bool = True,
    processing_time: str | None = None,
    query_name: str | None = None,
    before_batch: Callable[[int], None] | None = None,
    preview: Callable[[int, Row | None], None] | None = None,
    malformed: str | None = None,
) -> StreamingQuery:
    """Start the staging stream over a streaming DataFrame of topic messages.

    With ``available_now`` the run processes the whole backlog present at start and then stops
    by itself; otherwise it runs continuously on ``processing_time``.  ``before_batch`` is called
    with each batch id before the batch is staged (for progress reporting); ``preview`` gets each
    batch id with one staged row of it (None for an empty batch), read back after the write.
    Records with a NULL key go to the table ``rejects``, messages that do not decode to ``malformed``.
    """
    spark = messages.sparkSession

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        if before_batch is not None:
            before_batch(batch_id)
        stage_batch(batch, batch_id, lambda rows, number: append_batch(spark, staging, rows, number), rejects, malformed)
        if preview is not None:
            rows = spark.table(staging).where(F.col(BATCH_ID) == F.lit(int(batch_id))).limit(1).collect()
            preview(batch_id, rows[0] if rows else None)

    return start_batches(messages, each_batch, checkpoint, staging, [t for t in (rejects, malformed) if t],
                         available_now, processing_time, query_name)


def start_jdbc_staging_stream(
    messages: DataFrame,
    url: str,
    table: str,
    checkpoint: str,
    rejects: str,
    malformed: str,
    properties: dict[str, str] | None = None,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start the staging stream into ``table`` of a database over JDBC, created if absent.

    A failed write stops the stream, and the restart writes that batch again, so no row is lost but
    those of the retried batch may be there twice.  Rejected records and messages that do not decode go to
    the tables ``rejects`` and ``malformed`` of the catalog.
    """
    create_jdbc_staging(messages.sparkSession, url, table, properties)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        stage_batch(batch, batch_id, lambda rows, _: append_rows_jdbc(rows, url, table, properties), rejects, malformed)

    return start_batches(messages, each_batch, checkpoint, rejects, [malformed], available_now, processing_time)
