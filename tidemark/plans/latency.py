"""How long crawl runs took to publish their pages and to reach main."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.sources.landed import read_table

CRAWL_LATENCY_SQL = """WITH batches AS (SELECT batch_id, min(merged_at) AS merged_at FROM drain_log GROUP BY batch_id),
sent AS (
  SELECT p.run_id, max(p.published_at) AS last_published_at,
    CASE WHEN count(*) = count(b.merged_at) THEN max(b.merged_at) END AS merged_at
  FROM publish_log p LEFT JOIN batches b ON b.batch_id = p.batch_id GROUP BY p.run_id)
SELECT h.run_id, h.job_name, h.started_at, s.last_published_at, s.merged_at,
  (epoch_us(s.last_published_at) - epoch_us(h.started_at)) / 1e6 AS publish_seconds,
  (epoch_us(s.merged_at) - epoch_us(h.started_at)) / 1e6 AS merge_seconds
FROM crawl_history h LEFT JOIN sent s ON s.run_id = h.run_id"""


def crawl_latency(runs: DataFrame, published: DataFrame, drained: DataFrame) -> DataFrame:
    """Per run, the times of its last publish and of the drain that completed it in main.

    A batch is merged by its first successful drain; a run is merged once all its messages are.
    The publish log is reduced to one row per run and batch before it is joined, so neither a run
    nor a batch with very many messages is gathered in one task.
    """
    batches = drained.groupBy("batch_id").agg(F.min("merged_at").alias("merged_at"))
    sent = published.groupBy("run_id", "batch_id").agg(F.max("published_at").alias("published_at"))
    per_run = sent.join(batches, "batch_id", "left").groupBy("run_id").agg(
        F.max("published_at").alias("last_published_at"),
        F.when(F.count("*") == F.count("merged_at"), F.max("merged_at")).alias("merged_at"),
    )

    def seconds(until: str) -> Column:
        return (F.unix_micros(until) - F.unix_micros("started_at")) / F.lit(1e6)

    return runs.select("run_id", "job_name", "started_at").join(per_run, "run_id", "left").select(
        "run_id", "job_name", "started_at", "last_published_at", "merged_at",
        seconds("last_published_at").alias("publish_seconds"), seconds("merged_at").alias("merge_seconds"))


def run_latency_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``crawl_latency`` of the logged runs (crawl_history, publish_log, drain_log)."""
    return crawl_latency(*(read_table(spark, tables_dir, t) for t in ("crawl_history", "publish_log", "drain_log")))
