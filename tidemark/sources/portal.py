"""Landed portal pages as a replayable paged source.

Every fetch attempt of the paged registry API is landed once, raw, in a pages table
(page_id, run_id, page_offset, page_size, attempt, fetched_at, http_status, body).  A run first
asks for a count with a small probe page, then reads data pages at offsets 0, 100, 200, ... while
the offset is below the count plus one page, so the trailing empty page is read too.  Everything
downstream reads the attempt chosen here for each expected page, never the live API.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.json_text import numbers_as_text
from tidemark.records import item_schema

DATA_PAGE_SIZE = 100
PROBE_PAGE_SIZE = 10


def total_count(body: Column) -> Column:
    """The ``result.totalCount`` that a response reports."""
    return F.from_json(body, "result struct<totalCount: bigint>")["result"]["totalCount"]


# An array element that is a string holding what looks like an object; fields have a colon before them.
_OBJECT_IN_STRING = r'[\[,]\s*"\s*\{'


def item_texts(body: Column | str) -> Column:
    """The JSON text of each element of a response's ``result.items``; NULL when that is not an array.

    Strings are read without their quotes, so where one could pass for an object the elements are read
    with their types first and written out again, which keeps the quotes.
    """
    b = F.col(body) if isinstance(body, str) else body
    plain = F.from_json(numbers_as_text(b), "result struct<items: array<string>>")["result"]["items"]
    typed = F.from_json(numbers_as_text(b), "result struct<items: array<variant>>")["result"]["items"]
    quoted = F.transform(typed, lambda v: F.when(F.schema_of_variant(v) != "VOID", F.to_json(v)))
    return F.when(b.rlike(_OBJECT_IN_STRING), quoted).otherwise(plain)


def parse_items(texts: Column | str, schema: T.StructType | None = None) -> Column:
    """The items behind ``item_texts``; numbers keep their literal text.

    Each element is read by itself: one that is not an object becomes an item without any field,
    and a JSON null stays NULL.
    """
    def item(text: Column) -> Column:
        return F.from_json(F.when(text.isNull() | text.startswith("{"), text).otherwise("{}"), schema or item_schema())

    return F.transform(texts, item)


def with_parsed_body(pages: DataFrame) -> DataFrame:
    """Attach the response's ``item_texts`` and ``good``: status 200 with a ``result.items`` array; for
    count probes also ``reported_count``, the response's ``result.totalCount``.

    A body that is not a JSON object (HTML, truncated text, a bare array) has no
    ``result``, so it is never good.
    """
    return pages.withColumn("item_texts", item_texts("body")).withColumn(
        "reported_count", total_count(F.when(F.col("page_size") == PROBE_PAGE_SIZE, F.col("body")))
    ).withColumn(
        "good",
        F.coalesce((F.col("http_status") == 200) & F.col("item_texts").isNotNull(), F.lit(False)),
    )


def run_counts(attempts: DataFrame) -> DataFrame:
    """(run_id, total_count) for runs whose count probe has a good attempt.

    The chosen probe is the good page_size-10 attempt with the lowest attempt, then page_id.
    """
    probes = attempts.where((F.col("page_size") == PROBE_PAGE_SIZE) & F.col("good"))
    return probes.groupBy("run_id").agg(
        F.min_by(F.col("reported_count"), F.struct("attempt", "page_id")).alias("total_count")
    ).where(F.col("total_count").isNotNull())


def last_expected_offset(total_count: Column) -> Column:
    """The largest expected data offset: offsets run 0, 100, ... while offset < count + 100."""
    return F.floor((total_count + (DATA_PAGE_SIZE - 1)) / DATA_PAGE_SIZE) * DATA_PAGE_SIZE


OFFSETS_PER_CHUNK = 4096


def expected_offsets(counts: DataFrame) -> DataFrame:
    """(run_id, page_offset) for every data page a run must read, from its count.

    Offsets are generated in two steps, chunks of ``OFFSETS_PER_CHUNK`` pages first and then
    the pages of each chunk, with the chunks spread over tasks in between, so a run with a huge
    count is never expanded as one array in one task.
    """
    last = last_expected_offset(F.col("total_count"))
    pages = (last / DATA_PAGE_SIZE + 1).cast("bigint")
    chunks = counts.where(last >= 0).select(
        "run_id", pages.alias("_pages"),
        F.explode(F.sequence(F.lit(0).cast("bigint"), F.floor((pages - 1) / OFFSETS_PER_CHUNK).cast("bigint"))).alias("_chunk"),
    ).repartition("run_id", "_chunk")
    first = F.col("_chunk") * OFFSETS_PER_CHUNK
    upto = F.least(first + OFFSETS_PER_CHUNK, F.col("_pages")) - 1
    step = F.lit(DATA_PAGE_SIZE).cast("bigint")
    return chunks.select(
        "run_id", F.explode(F.sequence(first * DATA_PAGE_SIZE, upto * DATA_PAGE_SIZE, step)).alias("page_offset")
    )


def in_expected_range(offset: Column, total_count: Column) -> Column:
    return (offset >= 0) & (offset % DATA_PAGE_SIZE == 0) & (offset < total_count + DATA_PAGE_SIZE)


def good_data_attempts(attempts: DataFrame, counts: DataFrame) -> DataFrame:
    """Good page_size-100 attempts at an expected offset of a run with a count."""
    data = attempts.where((F.col("page_size") == DATA_PAGE_SIZE) & F.col("good"))
    return data.join(counts, "run_id").where(in_expected_range(F.col("page_offset"), F.col("total_count")))


def choose_pages(attempts: DataFrame, counts: DataFrame) -> DataFrame:
    """One row per run and expected offset that has a good attempt: the lowest attempt, then
    page_id, with all of that attempt's columns.  Pages are the grouping keys, so no group is
    larger than the attempts of one page."""
    good = good_data_attempts(attempts, counts)
    order = Window.partitionBy("run_id", "page_offset").orderBy("attempt", "page_id")
    return good.withColumn("_rank", F.row_number().over(order)).where(F.col("_rank") == 1).drop("_rank")


def paged_scan(pages: DataFrame) -> DataFrame:
    """The chosen body of every expected page: run_id, page_offset, attempt, body."""
    attempts = with_parsed_body(pages.select("page_id", "run_id", "page_offset", "page_size", "attempt", "http_status", "body"))
    chosen = choose_pages(attempts, run_counts(attempts))
    return chosen.select("run_id", "page_offset", "attempt", "body")


def chosen_documents(pages: DataFrame) -> DataFrame:
    """The chosen page of every expected offset with its items and the count that it reports itself."""
    attempts = with_parsed_body(pages.select("page_id", "run_id", "page_offset", "page_size", "attempt", "http_status", "body"))
    chosen = choose_pages(attempts, run_counts(attempts))
    return chosen.select("run_id", "page_offset", total_count(F.col("body")).alias("total_count"), parse_items("item_texts").alias("items"))


def page_unwrap(chosen: DataFrame) -> DataFrame:
    """One row per element of each chosen page's items: run_id, page_offset, pos, total_count, item."""
    return chosen.select(
        "run_id", "page_offset", "total_count", F.posexplode("items").alias("pos", "item")
    ).select("run_id", "page_offset", "pos", "total_count", "item")


def run_total_count(runs: DataFrame, pages: DataFrame) -> DataFrame:
    """Each run's catalogue count from its chosen count probe, NULL when unavailable."""
    attempts = with_parsed_body(pages.where(F.col("page_size") == PROBE_PAGE_SIZE).select(
        "page_id", "run_id", "page_offset", "page_size", "attempt", "http_status", "body"))
    return runs.select("run_id", "job_name").join(run_counts(attempts), "run_id", "left")


def runs_without_count(pages: DataFrame) -> DataFrame:
    """The runs (run_id) among landed pages that have no usable count probe, so that none of their pages is chosen."""
    probes = with_parsed_body(pages.where(F.col("page_size") == PROBE_PAGE_SIZE).select(
        "page_id", "run_id", "page_offset", "page_size", "attempt", "http_status", "body"))
    return pages.select("run_id").distinct().join(run_counts(probes), "run_id", "left_anti")


def judged_attempts(pages: DataFrame, folder: str) -> DataFrame:
    """Every attempt with ``good`` and ``reported_count`` but without its body, written to ``folder`` so
    that the steps that choose and count attempts do not parse bodies again."""
    with_parsed_body(pages.select("page_id", "run_id", "page_offset", "page_size", "attempt", "http_status", "body")).drop(
        "item_texts", "body").write.parquet(folder)
    return pages.sparkSession.read.parquet(folder)


def pending_pages(runs: DataFrame, pages: DataFrame) -> DataFrame:
    """Pages a run still has to fetch: (run_id, page_size, page_offset).

    A run with a count lists its expected data offsets without a good attempt; a run without a
    usable count lists its probe (page_size 10, offset 0), since its offsets are unknown.
    """
    attempts = with_parsed_body(pages.select("page_id", "run_id", "page_offset", "page_size", "attempt", "http_status", "body"))
    return pending_from_attempts(runs, attempts, run_counts(attempts))


def pending_from_attempts(runs: DataFrame, attempts: DataFrame, counts: DataFrame) -> DataFrame:
    """``pending_pages`` from already judged attempts and run counts."""
    counts = counts.join(runs.select("run_id"), "run_id", "left_semi")
    landed = good_data_attempts(attempts, counts).select("run_id", "page_offset").distinct()
    missing_data = expected_offsets(counts).join(landed, ["run_id", "page_offset"], "left_anti").select(
        "run_id", F.lit(DATA_PAGE_SIZE).alias("page_size"), "page_offset"
    )
    missing_probe = runs.select("run_id").join(counts, "run_id", "left_anti").select(
        "run_id", F.lit(PROBE_PAGE_SIZE).alias("page_size"), F.lit(0).cast("bigint").alias("page_offset")
    )
    return missing_data.unionByName(missing_probe)


def retry_rounds(pages: DataFrame, max_rounds: int = 3) -> DataFrame:
    """For every expected data page, the first fetch round whose attempt was good.

    Round 1 fetches every expected page and round k only those still pending, so a page's
    outcome in round k is its landed attempt number k.  good_round is NULL when the page is still
    pending after ``max_rounds``.
    """
    attempts = with_parsed_body(pages.select("page_id", "run_id", "page_offset", "page_size", "attempt", "http_status", "body"))
    counts = run_counts(attempts)
    first_good = (
        good_data_attempts(attempts, counts)
        .where(F.col("attempt").between(1, max_rounds))
        .groupBy("run_id", "page_offset")
        .agg(F.min("attempt").alias("good_round"))
    )
    return expected_offsets(counts).join(first_good, ["run_id", "page_offset"], "left")
