"""Topics landed as folders, replayed empty batches, and text that only looks like a timestamp."""

from pyspark.sql import functions as F

from tests.conftest import data_dir
from tidemark import workspace
from tidemark.functions.timestamps import iso_instant
from tidemark.plans import landed_jobs as jobs


def test_topic_folder_streams_the_same_messages_as_one_file(spark):
    landed = workspace.new_folder(spark, "landed")
    source = data_dir("sf0.001")
    spark.read.parquet(f"{source}/topic_messages.parquet").repartition(3).write.parquet(f"{landed}/topic_messages.parquet")
    rows = [sorted((r.msg_offset, r.value) for r in jobs.stream_topic_backlog(spark, d).collect() if r.value) for d in (source, landed)]
    assert rows[0] and rows[0] == rows[1]


def test_trailing_newline_is_no_timestamp(spark):
    rows = spark.createDataFrame([("2025-07-18",), ("2025-07-18\n",)], "t string").select(F.isnotnull(iso_instant("t")))
    assert [r[0] for r in rows.collect()] == [True, False]
