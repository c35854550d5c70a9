"""Streaming messages straight into the main table.

Each micro-batch's records are reduced to the newest row per key and upserted into main, which
is published as a new snapshot per batch.  The snapshot records the stream's last batch id, so
a batch that Spark re-runs after a crash between publishing and committing is not applied twice.
This trades the staging hand-off for lower latency; every batch rewrites main, so it suits a
main table small enough to rewrite at the trigger interval.
"""

from __future__ import annotations

from concurrent.futures import Future

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemark.operators.keyed import latest_per_key
from tidemark.operators.merge import upsert
from tidemark.operators.messages import typed_records
from tidemark.records import COLUMNS, KEY
from tidemark.tables.catalog import align_to_buckets
from tidemark.tables.snapshots import merged_batches, publish


def merge_batch(spark: SparkSession, messages: DataFrame, batch_id: int, main: str, stream: str) -> None:
    """Upsert one micro-batch of ``stream``, unless main already holds it."""
    done = merged_batches(spark, main, stream)
    if done and int(batch_id) <= max(done):
        return
    records = typed_records(messages).where(F.col(KEY).isNotNull()).select(*COLUMNS)
    delta = align_to_buckets(spark, main, latest_per_key(records)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        new_main = upsert(spark.table(main), delta)
        publish(spark, main, new_main, merged=[int(batch_id)], key=KEY, stream=stream)
    finally:
        delta.unpersist()


def start_main_stream(messages: DataFrame, main: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    spark = messages.sparkSession
    started: Future[str] = Future()

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        merge_batch(spark, batch, batch_id, main, started.result())

    writer = messages.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    query = writer.start()
    started.set_result(str(query.id))
    return query
