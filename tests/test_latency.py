import pytest

from tests.compare import assert_same, duck
from tests.conftest import data_dir
from tidemark.plans.latency import CRAWL_LATENCY_SQL, crawl_latency, run_latency_report


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_latency_matches_reference_sql(spark, folder):
    assert_same(run_latency_report(spark, data_dir(folder)), duck(data_dir(folder)), CRAWL_LATENCY_SQL, folder)


def test_run_is_merged_once_every_message_is(spark):
    runs = spark.sql("select id run_id, 'job' job_name, timestamp'2025-06-01 00:00:00' started_at from range(1, 5)")
    published = spark.sql("""select run_id, timestamp'2025-06-01 00:00:10.5' published_at, batch_id
                             from values (1, 1), (1, 2), (2, 2), (2, null), (3, 3) as t(run_id, batch_id)""")
    drained = spark.sql("""select batch_id, cast(merged_at as timestamp) merged_at from values
                           (1, '2025-06-01 00:01:00'), (2, null), (2, '2025-06-01 00:02:00'), (2, '2025-06-01 00:09:00'),
                           (3, null) as t(batch_id, merged_at)""")
    got = crawl_latency(runs, published, drained).select("run_id", "publish_seconds", "merge_seconds").orderBy("run_id")
    assert [tuple(r) for r in got.collect()] == [(1, 10.5, 120.0), (2, 10.5, None), (3, 10.5, None), (4, None, None)]
