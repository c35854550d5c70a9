"""Streams that watch a topic, and the staging stream into a database.  All messages are made up for the test."""

import datetime as dt
import json
import random

import pytest
from pyspark.sql import functions as F

from tests.compare import spark_rows
from tests.conftest import data_dir
from tidemark.operators.keyed import latest_per_key
from tidemark.operators.messages import typed_records
from tidemark.plans import landed_jobs as jobs
from tidemark.records import COLUMNS, KEY, VERSION
from tidemark.sources.topic import TOPIC_SCHEMA, read_topic_stream

NOON = dt.datetime(2025, 7, 1, 12, tzinfo=dt.timezone.utc)


def add(spark, folder, rows):
    """Adds one file of messages (offset, minutes after noon, records) to a topic."""
    values = [(o, jobs.TOPIC, 0, NOON + dt.timedelta(minutes=m), None if v is None else bytearray(json.dumps(v).encode())) for o, m, v in rows]
    spark.createDataFrame(values, TOPIC_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def record(key, letter, name="x"):
    return {KEY: key, "thongTinRutSoDangKy": letter, "tenThuoc": name, VERSION: "2025-07-01"}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_database_staging_keeps_every_value(spark, folder):
    staged = jobs.stream_topic_to_database(spark, data_dir(folder)).cache()
    topic = spark.read.parquet(f"{data_dir(folder)}/topic_messages.parquet").where(F.col("topic") == jobs.TOPIC)
    records = typed_records(topic).where(F.col(KEY).isNotNull()).select(*COLUMNS).cache()
    assert set(spark_rows(staged)) <= set(spark_rows(records))
    newest = [spark_rows(latest_per_key(rows).select(KEY, VERSION)) for rows in (staged, records)]
    assert sorted(newest[0], key=str) == sorted(newest[1], key=str) and staged.count() == len(newest[1])


def test_failed_database_write_stops_the_stream(spark):
    with pytest.raises(Exception, match="(?i)driver"):
        jobs.stream_topic_to_database(spark, data_dir("sf0.001"), url="jdbc:nothing:here", table="T")
