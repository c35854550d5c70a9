"""Reports for whoever keeps the jobs running: failed tasks, and published pages that never reached staging."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.sources.landed import read_table

TASK_FAILURES_SQL = """WITH attempts AS (
  SELECT 'crawl' AS task, run_id AS attempt_id, job_name, started_at, state = 'success' AS good, state = 'running' AS running FROM crawl_runs
  UNION ALL
  SELECT 'merge', drain_id, NULL, min(started_at), count(*) = count(merged_at), false FROM drain_log GROUP BY drain_id),
numbered AS (
  SELECT *, count(*) FILTER (WHERE good) OVER w AS successes, lead(attempt_id) OVER w AS later,
    min(CASE WHEN good THEN started_at END) OVER (PARTITION BY task, job_name ORDER BY started_at, attempt_id
      ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS recovered_at
  FROM attempts WINDOW w AS (PARTITION BY task, job_name ORDER BY started_at, attempt_id))
SELECT task, attempt_id, job_name, started_at,
  row_number() OVER (PARTITION BY task, job_name, successes ORDER BY started_at, attempt_id) AS failed_in_row, recovered_at
FROM numbered WHERE NOT good AND NOT (running AND later IS NULL)"""

LOST_PAGE_RECOVERY_SQL = """WITH pages AS (
  SELECT run_id, page_offset, max(published_at) AS last_at, count(batch_id) AS staged FROM publish_log GROUP BY 1, 2),
lost AS (SELECT run_id, count(*) AS pages_lost FROM pages
         WHERE staged = 0 AND last_at < (SELECT max(published_at) FROM publish_log WHERE batch_id IS NOT NULL) GROUP BY 1),
runs AS (SELECT h.*, lag(started_at) OVER (PARTITION BY job_name ORDER BY started_at, run_id) AS recrawl_from
         FROM crawl_history h WHERE run_id IN (SELECT run_id FROM publish_log))
SELECT r.run_id, r.job_name, r.started_at, l.pages_lost, r.recrawl_from FROM lost l JOIN runs r USING (run_id)"""


def task_failures(runs: DataFrame, drains: DataFrame) -> DataFrame:
    """Every failed crawl and merge: task, attempt_id, job_name, started_at, failed_in_row (failures since
    the last success) and recovered_at (start of the next success).

    A merge failed if a batch that it took was not merged.  A job's latest crawl may still be running and is left out then.
    """
    crawls = runs.select(F.lit("crawl").alias("task"), F.col("run_id").alias("attempt_id"), "job_name", "started_at",
                         (F.col("state") == "success").alias("good"), (F.col("state") == "running").alias("running"))
    merges = drains.groupBy("drain_id").agg(F.min("started_at").alias("started_at"), (F.count("*") == F.count("merged_at")).alias("good")).select(
        F.lit("merge").alias("task"), F.col("drain_id").alias("attempt_id"), F.lit(None).cast("string").alias("job_name"), "started_at", "good",
        F.lit(False).alias("running"))
    order = Window.partitionBy("task", "job_name").orderBy("started_at", "attempt_id")
    following = order.rowsBetween(1, Window.unboundedFollowing)
    numbered = crawls.unionAll(merges).select(
        "*", F.count_if("good").over(order).alias("successes"), F.lead("attempt_id").over(order).alias("later"),
        F.first(F.when(F.col("good"), F.col("started_at")), ignorenulls=True).over(following).alias("recovered_at"))
    in_row = F.row_number().over(Window.partitionBy("task", "job_name", "successes").orderBy("started_at", "attempt_id"))
    failed = numbered.where("not good and not (running and later is null)")
    return failed.select("task", "attempt_id", "job_name", "started_at", in_row.cast("bigint").alias("failed_in_row"), "recovered_at")


def lost_pages(runs: DataFrame, published: DataFrame) -> DataFrame:
    """Runs with published pages that staging missed: run_id, job_name, started_at, pages_lost and
    recrawl_from, the cursor that brings them back (NULL: a full crawl).

    A page is lost if it was never staged although something published later was.
    """
    pages = published.groupBy("run_id", "page_offset").agg(F.max("published_at").alias("last_at"), F.count("batch_id").alias("staged"))
    reached = published.where("batch_id is not null").agg(F.max("published_at")).first()[0]
    lost = F.count_if((F.col("staged") == 0) & (F.col("last_at") < F.lit(reached).cast("timestamp"))).alias("pages_lost")
    per_run = pages.groupBy("run_id").agg(lost)
    # Every run that published moved its job's cursor to its start.
    before = F.lag("started_at").over(Window.partitionBy("job_name").orderBy("started_at", "run_id"))
    return runs.join(per_run, "run_id").select("run_id", "job_name", "started_at", "pages_lost", before.alias("recrawl_from")).where("pages_lost > 0")


def task_failure_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``task_failures`` of the crawl runs and the logged drains."""
    return task_failures(read_table(spark, tables_dir, "crawl_runs"), read_table(spark, tables_dir, "drain_log"))


def lost_page_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``lost_pages`` of the logged runs."""
    return lost_pages(read_table(spark, tables_dir, "crawl_history"), read_table(spark, tables_dir, "publish_log"))
