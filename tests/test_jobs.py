"""Tables, the crawl, the drain and the staging stream on small hand-made inputs."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tidemark import workspace
from tidemark.operators.keyed import latest_per_key
from tidemark.plans import landed_jobs as jobs
from tidemark.records import BATCH_ID, COLUMNS, KEY, VERSION, staging_schema
from tidemark.sources import topic as topics
from tidemark.streaming.staging_stream import start_staging_stream

UTC = dt.timezone.utc


def _tables(spark, label):
    db, main, staging, rejects = jobs.new_ingest_tables(spark, label)
    return main, staging


def _staged(spark, rows):
    return spark.createDataFrame([r + (b,) for r, b in rows], staging_schema())


def _runs_df(spark, rows):
    return spark.createDataFrame(rows, "run_id long, job_name string, started_at timestamp, ended_at timestamp, state string")


def _page_rows(run_id, pages, total, start_id=0, probe=True, failed=()):
    """Landed attempts made up for the test; offsets in ``failed`` land as a gateway error page."""
    rows, pid = [], start_id
    if probe:
        rows.append((pid, run_id, 0, 10, 1, 200, json.dumps({"result": {"totalCount": total, "items": []}})))
        pid += 1
    for i, its in enumerate(pages):
        status, body = (502, "<html>bad gateway</html>") if i * 100 in failed else (
            200, json.dumps({"result": {"totalCount": total, "items": its}}))
        rows.append((pid, run_id, i * 100, 100, 1, status, body))
        pid += 1
    return rows


PYTHON_OPERATORS = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


@pytest.mark.parametrize("name", ["scan_pages", "unwrap_pages", "item_reasons", "page_messages", "message_arrays",
                                  "cast_record_ids", "staging_latest", "upsert_staged", "incremental_upsert",
                                  "staging_batch_report", "key_violation_report", "crawl_run_report"])
def test_plans_stay_in_the_jvm(spark, name):
    plan = getattr(jobs, name)(spark, data_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert not any(op in plan for op in PYTHON_OPERATORS), name


def test_cursor_filter_reaches_the_scan(spark):
    plan = jobs.staged_since_cursor(spark, data_dir("sf0.01"))._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(lastModificationTime), GreaterThan(lastModificationTime" in plan


def test_newest_per_key_reduces_before_the_shuffle(spark):
    plan = jobs.staging_latest(spark, data_dir("sf0.01"))._jdf.queryExecution().executedPlan().toString()
    assert "partial_max" in plan and "Window" not in plan


def test_continuous_stream_stages_each_arrival_once(spark):
    folder = workspace.new_folder(spark, "live-topic")
    landed = spark.read.parquet(f"{data_dir('sf0.01')}/topic_messages.parquet").where(F.col("topic") == "all_data")
    _, staging = _tables(spark, "live")
    topics.create_topic(spark, folder)
    stream = topics.read_topic_stream(spark, "all_data", folder=folder)
    query = start_staging_stream(stream, staging, workspace.new_folder(spark, "live-ck"), available_now=False,
                                 processing_time="1 second")
    try:
        for lo, hi in ((0, 10), (10, 21)):
            part = landed.where((F.col("msg_offset") >= lo) & (F.col("msg_offset") < hi)).coalesce(1)
            topics.publish(spark, part.select("msg_offset", "value"), "all_data", order_by=("msg_offset",), folder=folder)
            query.processAllAvailable()
    finally:
        query.stop()
    staged = spark.table(staging)
    assert staged.select(BATCH_ID).distinct().count() >= 2
    assert staged.groupBy(BATCH_ID, KEY).count().where("count > 1").count() == 0
    once = jobs.stream_topic_to_staging(spark, data_dir("sf0.01"))
    a = latest_per_key(staged.select(*COLUMNS)).select(KEY, VERSION)
    b = latest_per_key(once.select(*COLUMNS)).select(KEY, VERSION)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_packing_reshapes_each_page_in_place(spark):
    plan = jobs.page_messages(spark, data_dir("sf0.01"))._jdf.queryExecution().executedPlan().toString()
    # items are filtered and encoded with higher-order functions on the page row: no explode,
    # and the only grouping is the per-run count probe
    assert "Generate" not in plan
    assert plan.count("Aggregate") <= 2


def test_incremental_load_reads_staging_once(spark):
    # Staging was read when the delta was stored; what is left reads main once, and the delta's keys and rows.
    result = jobs.incremental_upsert(spark, data_dir("sf0.01"))
    leaves = result._jdf.queryExecution().optimizedPlan().collectLeaves()
    assert leaves.size() == 3 and not any("registration_staging" in f for f in result.inputFiles())
