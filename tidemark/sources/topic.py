"""Message topics: subscribing as a stream and publishing keyless messages.

A topic is either a Kafka topic (``fmt="kafka"``, options passed through to the connector) or a
file-backed topic: a folder of Parquet segments with the columns of a landed message log
(msg_offset, topic, msg_partition, msg_ts, value).  Publishing to a file-backed topic appends one
segment per write task, with offsets that increase in the order the values were given.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

TOPIC_SCHEMA = T.StructType([
    T.StructField("msg_offset", T.LongType()),
    T.StructField("topic", T.StringType()),
    T.StructField("msg_partition", T.IntegerType()),
    T.StructField("msg_ts", T.TimestampType()),
    T.StructField("value", T.BinaryType()),
])


def read_topic_stream(
    spark: SparkSession,
    topic: str,
    folder: str | None = None,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
    max_bytes_per_trigger: int | None = None,
    fmt: str = "parquet",
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Subscribe to ``topic`` from its earliest message.

    A file-backed topic is read from ``folder`` (optionally only files matching ``file_glob``);
    only messages whose topic equals ``topic`` exactly are delivered.  ``max_files_per_trigger`` or
    ``max_bytes_per_trigger`` bounds a micro-batch; Kafka takes ``maxOffsetsPerTrigger`` in ``options``.  The stream's checkpoint
    records the files or offsets already processed, so a restart resumes after them.
    """
    opts = dict(options or {})
    if fmt == "kafka":
        reader = spark.readStream.format("kafka").option("subscribe", topic).option("startingOffsets", "earliest")
        for k, v in opts.items():
            reader = reader.option(k, v)
        raw = reader.load()
        return raw.select(
            F.col("offset").alias("msg_offset"), "topic", F.col("partition").alias("msg_partition"),
            F.col("timestamp").alias("msg_ts"), "value",
        )
    reader = spark.readStream.schema(TOPIC_SCHEMA)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    elif max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_trigger)
    for k, v in opts.items():
        reader = reader.option(k, v)
    stream = reader.format(fmt).load(folder)
    return stream.where(F.col("topic") == F.lit(topic)).select(*[f.name for f in TOPIC_SCHEMA.fields])


def create_topic(spark: SparkSession, folder: str) -> None:
    """Create an empty file-backed topic, so that a stream can subscribe before anything is
    published.  Creating an existing topic adds nothing to it."""
    spark.createDataFrame([], TOPIC_SCHEMA).write.mode("append").parquet(folder)


def read_topic(spark: SparkSession, folder: str, topic: str | None = None) -> DataFrame:
    """Read a file-backed topic from its start as a batch DataFrame."""
    df = spark.read.schema(TOPIC_SCHEMA).parquet(folder)
    return df if topic is None else df.where(F.col("topic") == F.lit(topic))


def next_offset(spark: SparkSession, folder: str) -> int:
    """The offset the next published message gets (0 for a new topic)."""
    try:
        row = spark.read.schema(TOPIC_SCHEMA).parquet(folder).agg(F.max("msg_offset")).collect()[0][0]
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return 0
        raise
    return 0 if row is None else int(row) + 1


def publish(
    spark: SparkSession,
    values: DataFrame,
    topic: str,
    order_by: Sequence[str] = (),
    folder: str | None = None,
    fmt: str = "parquet",
    options: dict[str, str] | None = None,
) -> None:
    """Publish ``values.value`` as keyless messages (a NULL value stays a NULL message).

    Each write task publishes its rows in ``order_by`` order; the job fails on any write error
    instead of skipping a message, and a file-backed topic only shows the new segments once the
    write job has committed (the flush).
    """
    ordered = values.sortWithinPartitions(*order_by) if order_by else values
    if fmt == "kafka":
        writer = ordered.select("value").write.format("kafka").option("topic", topic)
        for k, v in (options or {}).items():
            writer = writer.option(k, v)
        writer.save()
        return
    base = next_offset(spark, folder)
    segment = ordered.select(
        (F.lit(base) + F.monotonically_increasing_id()).alias("msg_offset"),
        F.lit(topic).alias("topic"),
        F.spark_partition_id().alias("msg_partition"),
        F.current_timestamp().alias("msg_ts"),
        F.col("value").cast("binary").alias("value"),
    )
    segment.write.mode("append").format(fmt).save(folder)
