"""Monitoring reports and the company directory, on rows written out by hand and against reference SQL."""

import pytest

from tests.compare import assert_same, duck
from tests.conftest import data_dir
from tidemark.operators.companies import ROLES, company_directory
from tidemark.plans import monitoring
from tidemark.records import COLUMNS, record_schema


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("report,sql", [(monitoring.task_failure_report, monitoring.TASK_FAILURES_SQL),
                                        (monitoring.lost_page_report, monitoring.LOST_PAGE_RECOVERY_SQL)])
def test_reports_match_reference_sql(spark, folder, report, sql):
    assert_same(report(spark, data_dir(folder)), duck(data_dir(folder)), sql, folder)


def test_failures_in_a_row_and_recovery(spark):
    # Made-up attempts: (id, job, hour, state), and drains with the batches that they merged or did not.
    crawls = [(1, "a", 1, "failed"), (2, "a", 2, "running"), (3, "a", 3, "success"), (4, "a", 4, "failed"), (5, "a", 5, "running"), (6, "A", 2, "failed")]
    runs = spark.createDataFrame(crawls, "run_id long, job_name string, hour int, state string").selectExpr(
        "*", "timestamp_seconds(3600 * hour) started_at")
    drains = spark.createDataFrame([(1, 1, 1), (1, 1, None), (2, 2, 2), (3, 3, None)], "drain_id long, hour int, merged int").selectExpr(
        "drain_id", "timestamp_seconds(3600 * hour) started_at", "timestamp_seconds(merged) merged_at")
    got = monitoring.task_failures(runs, drains).selectExpr("task", "attempt_id", "failed_in_row", "unix_seconds(recovered_at) div 3600").collect()
    assert sorted(map(tuple, got)) == [("crawl", 1, 1, 3), ("crawl", 2, 2, 3), ("crawl", 4, 1, None), ("crawl", 6, 1, None), ("merge", 1, 1, 2), ("merge", 3, 1, None)]


def test_lost_pages_name_the_cursor_that_brings_them_back(spark):
    runs = spark.createDataFrame([(1, "a", 1), (2, "a", 2), (3, "a", 3), (4, "a", 4), (5, "b", 5)], "run_id long, job_name string, hour int").selectExpr(
        "run_id", "job_name", "timestamp_seconds(3600 * hour) started_at")
    # Made-up log: (run, page, time, batch).  Run 2 published nothing; the last page of run 5 may still be staged.
    log = [(1, 0, 10, None), (1, 0, 11, None), (1, 100, 12, 7), (3, 0, 20, None), (3, 0, 21, 8), (4, 0, 30, None), (4, 100, 31, None), (5, 0, 40, 9), (5, 100, 41, None)]
    published = spark.createDataFrame(log, "run_id long, page_offset long, at int, batch_id long").selectExpr(
        "run_id", "page_offset", "timestamp_seconds(at) published_at", "batch_id")
    got = monitoring.lost_pages(runs, published).selectExpr("run_id", "pages_lost", "unix_seconds(recrawl_from) div 3600").collect()
    assert sorted(map(tuple, got)) == [(1, 1, None), (4, 2, 3)]
    assert monitoring.lost_pages(runs, published.where("batch_id is null")).count() == 0


def test_company_directory_keeps_the_latest_details(spark):
    def row(version, registrant=(), manufacturer=()):
        values = dict(zip(ROLES["registrant"], registrant)) | dict(zip(ROLES["manufacturer"], manufacturer))
        return tuple(values.get(c) for c in COLUMNS[:-1]) + (version,)

    import datetime as dt
    at = [dt.datetime(2025, 1, day, tzinfo=dt.timezone.utc) for day in (1, 2)]
    rows = [row(at[0], (1, "Old", "x", "VN"), (2, "Two", None, "FR")), row(at[1], (None, "No id", "x", "VN"), (1, "New", None, "VN")),
            row(at[1], (1, "New", "b", None), (2, "Two", None, "FR")), row(None, (1, "Undated", "a", "a"), (3, None, None, None))]
    got = sorted(map(tuple, company_directory(spark.createDataFrame(rows, record_schema())).collect()))
    assert got == [(1, "New", "b", None, 3, 1, 4), (2, "Two", None, "FR", 0, 2, 1), (3, None, None, None, 0, 1, 1)]
