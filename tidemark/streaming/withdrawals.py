"""Watching a topic for withdrawn registrations: a withdrawal letter that main does not know of.

Each registration gives one alert.  The table of alerts is the stream's memory: a micro-batch is first reduced to
one row per registration, then what main knew or an earlier batch reported is left out, and the rest
replaces the batch's partition, so a batch that runs again neither loses nor repeats an alert.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemark.operators.messages import expand_struct, explode_records, parse_json_arrays
from tidemark.records import BATCH_ID, KEY, VERSION
from tidemark.streaming.batches import start_batches
from tidemark.tables.catalog import REPLACE_PARTITIONS
from tidemark.tables.staging import overwrite_partition

LETTER = "thongTinRutSoDangKy"
ALERT_COLUMNS = [KEY, "msg_offset", "pos", "tenThuoc", LETTER, VERSION]


def create_alerts_table(spark: SparkSession, name: str) -> None:
    """Create the table of withdrawal alerts if it is absent."""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} (`{KEY}` STRING, msg_offset BIGINT, pos INT, tenThuoc STRING, `{LETTER}` STRING, "
              f"`{VERSION}` TIMESTAMP, `{BATCH_ID}` BIGINT) USING parquet {REPLACE_PARTITIONS} PARTITIONED BY (`{BATCH_ID}`)")


def has_letter() -> Column:
    return F.col(LETTER).isNotNull() & (F.col(LETTER) != "")


def new_withdrawals(messages: DataFrame, known: DataFrame) -> DataFrame:
    """The first record with a letter of each registration that is not in ``known``, by message offset and position."""
    records = expand_struct(explode_records(parse_json_arrays(messages))).where(F.col(KEY).isNotNull() & has_letter())
    order = ["msg_offset", "pos"]
    first = F.min(F.struct(*order, *[c for c in ALERT_COLUMNS if c not in (KEY, *order)])).alias("first")
    return records.groupBy(KEY).agg(first).join(known, KEY, "left_anti").select(KEY, "first.*").select(*ALERT_COLUMNS)


def start_withdrawal_watch(messages: DataFrame, main: DataFrame, alerts: str, checkpoint: str, available_now: bool = True,
                           processing_time: str | None = None) -> StreamingQuery:
    """Start watching a stream of messages; alerts go to the table ``alerts``.

    ``main`` is read once: letters that it gets while the stream runs are not taken into account.
    """
    spark = messages.sparkSession
    known = main.where(has_letter()).select(KEY).distinct().persist(StorageLevel.MEMORY_AND_DISK)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        earlier = spark.table(alerts).where(F.col(BATCH_ID) < int(batch_id)).select(KEY)
        found = new_withdrawals(batch, known).join(earlier, KEY, "left_anti").persist(StorageLevel.MEMORY_AND_DISK)
        try:
            overwrite_partition(found, alerts, BATCH_ID, batch_id, ALERT_COLUMNS)
        finally:
            found.unpersist()

    return start_batches(messages, each_batch, checkpoint, alerts, (), available_now, processing_time)
