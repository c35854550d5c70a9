"""Watching a topic for downtime: spans without any message for longer than a limit.

Messages may come days late and still end or split a silence, so the first and the last message time
of every slot as long as the limit are kept.  No longer silence fits inside a slot, so silences lie
between one slot's last message and the next one's first.  Each micro-batch adds one small row per slot
that it has messages in, however many they are; nothing is kept in memory between micro-batches.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

SLOTS = "slot BIGINT, first_at TIMESTAMP, last_at TIMESTAMP"


def start_downtime_watch(messages: DataFrame, slots: str, checkpoint: str, limit: dt.timedelta = dt.timedelta(hours=1),
                         available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Start watching a stream of messages; the slots of each micro-batch are added to the folder ``slots``.

    A slot may be added many times; ``downtimes`` reads the folder as a whole, which repeats do not change.
    """
    slot = F.expr(f"unix_micros(msg_ts) div {limit // dt.timedelta(microseconds=1)}")

    def add_slots(batch: DataFrame, _: int) -> None:
        times = batch.where("msg_ts is not null").groupBy(slot.alias("slot")).agg(
            F.min("msg_ts").alias("first_at"), F.max("msg_ts").alias("last_at"))
        times.repartition(1).write.mode("append").parquet(slots)

    writer = messages.select("msg_ts").writeStream.option("checkpointLocation", checkpoint).foreachBatch(add_slots)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time or "1 minute")
    return writer.start()


def downtimes(slots: DataFrame, limit: dt.timedelta = dt.timedelta(hours=1)) -> DataFrame:
    """The silences over ``limit`` between messages: silent_from, silent_to, silent_seconds.

    The time before the first message and after the last is none.  Slots are few (24 a day for a
    limit of an hour), so they are put in order in one task.
    """
    known = slots.groupBy("slot").agg(F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at"))
    spans = known.select(F.lag("last_at").over(Window.orderBy("slot")).alias("silent_from"), F.col("first_at").alias("silent_to"))
    silent = F.unix_micros("silent_to") - F.unix_micros("silent_from")
    return spans.where(silent > limit // dt.timedelta(microseconds=1)).withColumn("silent_seconds", silent / F.lit(1e6))
