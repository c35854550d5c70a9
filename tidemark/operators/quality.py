"""Data-quality reports over pages, messages, staged batches and keyed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions import lenient_int
from tidemark.operators.messages import decode_records
from tidemark.sources.portal import item_texts
from tidemark.records import BATCH_ID, INT_COLUMNS, KEY, STAGING_COLUMNS, VERSION


# Row text for hashing: every field present (NULL as null) and instants to the microsecond, so
# two rows have the same text exactly when all their values are equal.
ROW_JSON_OPTIONS = {"ignoreNullFields": "false", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}


def key_violations(df: DataFrame, table_name: str, key: str = KEY) -> DataFrame:
    """(table_name, key, n_rows) for key values that are NULL or held by more than one row.

    Counting is a partial-then-final aggregate on the key alone, so only counts are shuffled.
    """
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("n_rows"))
    return counts.where(F.col(key).isNull() | (F.col("n_rows") > 1)).select(
        F.lit(table_name).alias("table_name"), key, "n_rows"
    )


def malformed_pages(pages: DataFrame) -> DataFrame:
    """Landed attempts that are not usable responses, with the first problem that applies:
    http_error, unparseable (NULL body, not a JSON object) or no_result (no result.items array)."""
    items_ok = item_texts("body").isNotNull()
    problem = (
        F.when(F.col("http_status").isNull() | (F.col("http_status") != 200), F.lit("http_error"))
        .when(items_ok, F.lit(None).cast("string"))
        .when(F.col("body").isNull() | F.json_object_keys("body").isNull(), F.lit("unparseable"))
        .otherwise(F.lit("no_result"))
    )
    return pages.select("page_id", "run_id", "page_offset", "page_size", "attempt", problem.alias("problem")).where(
        F.col("problem").isNotNull()
    )


def malformed_messages(messages: DataFrame, *more: str) -> DataFrame:
    """(msg_offset, msg_ts, problem, and the columns ``more``) for messages that yield no records for
    a reason other than being empty: null_value or unparseable."""
    problem = (
        F.when(F.col("value").isNull(), F.lit("null_value"))
        .when(decode_records("value").isNull(), F.lit("unparseable"))
    )
    return messages.select("msg_offset", "msg_ts", problem.alias("problem"), *more).where(F.col("problem").isNotNull())


def repeated_messages(messages: DataFrame) -> DataFrame:
    """(first_offset, last_offset, n_copies) per message value landed at two or more offsets.

    Values are grouped by their SHA-256 digest, an independent 64-bit hash and their length
    instead of the bytes themselves, so the shuffle moves a few dozen bytes per message rather
    than the messages; two different values would have to collide in both hashes at once.
    """
    records = decode_records("value")
    candidates = messages.where(F.col("value").isNotNull() & (F.size(records) > 0))
    return (
        candidates.groupBy(F.sha2(F.col("value"), 256).alias("_digest"), F.xxhash64("value").alias("_hash"),
                           F.length("value").alias("_len"))
        .agg(F.min("msg_offset").alias("first_offset"), F.max("msg_offset").alias("last_offset"),
             F.count(F.lit(1)).alias("n_copies"))
        .where(F.col("n_copies") >= 2)
        .select("first_offset", "last_offset", "n_copies")
    )


def cast_failures(expanded: DataFrame) -> DataFrame:
    """(column_name, n_values, n_failed) for each integer field: non-NULL texts and how many of
    them the lenient integer cast turns into NULL.  One global aggregate, then four rows."""
    aggs = []
    for c in INT_COLUMNS:
        aggs.append(F.count(F.col(c)).alias(f"{c}__n"))
        aggs.append(F.count(F.when(F.col(c).isNotNull() & lenient_int(c).isNull(), F.lit(1))).alias(f"{c}__f"))
    totals = expanded.agg(*aggs)
    rows = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"{c}__n").alias("n_values"), F.col(f"{c}__f").alias("n_failed"))
        for c in INT_COLUMNS
    ])
    return totals.select(F.inline(rows))


def reject_summary(split: DataFrame) -> DataFrame:
    """(run_id, reason, n_items) over rejected items."""
    return split.where(F.col("reason").isNotNull()).groupBy("run_id", "reason").agg(F.count(F.lit(1)).alias("n_items"))


def repeated_items_per_run(unwrapped: DataFrame) -> DataFrame:
    """(run_id, key, n_items) for registrations served at two or more positions of one run."""
    served = unwrapped.where(F.col("item")[KEY].isNotNull()).select("run_id", F.col("item")[KEY].alias(KEY))
    return served.groupBy("run_id", KEY).agg(F.count(F.lit(1)).alias("n_items")).where(F.col("n_items") >= 2)


def staging_batch_summary(staging: DataFrame) -> DataFrame:
    """Per batch: rows, distinct keys, exact repeats, NULL versions and the version range.

    Three aggregates, each smaller than the last: distinct rows (exact repeats collapse in the
    partial aggregate), then (batch, key) groups, then batches.  Distinct rows are grouped by
    batch, key, version and two independent hashes of the whole row rather than by all 30
    columns, so the first shuffle moves a few dozen bytes per row instead of the rows.
    """
    row_text = F.to_json(F.struct(*STAGING_COLUMNS), ROW_JSON_OPTIONS)
    rows = staging.groupBy(
        BATCH_ID, KEY, VERSION, F.sha2(row_text, 256).alias("_digest"), F.xxhash64(*STAGING_COLUMNS).alias("_hash")
    ).agg(F.count(F.lit(1)).alias("_copies"))
    per_key = rows.groupBy(BATCH_ID, KEY).agg(
        F.sum("_copies").alias("_rows"),
        F.count(F.lit(1)).alias("_distinct"),
        F.sum(F.when(F.col(VERSION).isNull(), F.col("_copies")).otherwise(0)).alias("_null_versions"),
        F.min(VERSION).alias("_min"),
        F.max(VERSION).alias("_max"),
    )
    return per_key.groupBy(BATCH_ID).agg(
        F.sum("_rows").cast("bigint").alias("n_rows"),
        F.count(F.lit(1)).alias("n_keys"),
        (F.sum("_rows") - F.sum("_distinct")).cast("bigint").alias("n_repeated"),
        F.sum("_null_versions").cast("bigint").alias("n_null_versions"),
        F.min("_min").alias("min_version"),
        F.max("_max").alias("max_version"),
    )
