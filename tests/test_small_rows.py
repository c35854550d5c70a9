"""Jobs on a few rows written out by hand.  All rows are made up for the test."""

import datetime as dt
import json

import pytest

from tests.conftest import data_dir
from tidemark import workspace
from tidemark.operators.quality import key_violations
from tidemark.plans import landed_jobs as jobs
from tidemark.plans.refresh import upsert_stored
from tidemark.records import COLUMNS


def response(items, total=1):
    return json.dumps({"result": {"totalCount": total, "items": items}}, ensure_ascii=False)


def test_dropping_an_absent_column_changes_nothing(spark):
    staging = spark.read.parquet(f"{data_dir('odd')}/registration_staging.parquet")
    assert jobs.staging_without_id(spark, data_dir("odd")).columns == staging.columns


def test_small_delta_leaves_main_in_place(spark):
    main = spark.read.parquet(f"{data_dir('sf0.01')}/registrations.parquet").select(*COLUMNS)
    result = upsert_stored(main, main.limit(20), f"{workspace.new_folder(spark, 'delta')}/rows")
    plan = result._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan and "hashpartitioning" not in plan
    assert result.count() == main.count()
