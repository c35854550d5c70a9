"""Loads of the main table: first full load, one incremental load, and the full refresh that
runs crawl, stream and merge in order."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions import iso_instant, lenient_int
from tidemark.operators.incremental import DEFAULT_LOOKBACK, incremental_filter
from tidemark.operators.items import flat_fields, is_valid
from tidemark.operators.keyed import latest_per_key
from tidemark.operators.merge import upsert
from tidemark.records import COLUMNS, INT_COLUMNS, TIME_COLUMNS
from tidemark.sources import portal
from tidemark.tables.catalog import align_to_buckets


def typed_from_text(flat: DataFrame) -> DataFrame:
    """Flat text records to typed records: lenient INT ids, ISO-8601 instants for the times."""
    conv = {c: lenient_int(c) for c in INT_COLUMNS}
    conv.update({c: iso_instant(c) for c in TIME_COLUMNS})
    return flat.withColumns(conv)


def valid_records(pages: DataFrame) -> DataFrame:
    """Typed records of every valid item of every chosen page, with run_id, page_offset, pos."""
    unwrapped = portal.page_unwrap(portal.chosen_documents(pages))
    valid = unwrapped.where(is_valid(F.col("item")))
    return typed_from_text(valid.select("run_id", "page_offset", "pos", *flat_fields(F.col("item"))))


def initial_load_rows(pages: DataFrame) -> DataFrame:
    """The first main table: the newest valid record per key over every landed run."""
    return latest_per_key(valid_records(pages).select(*COLUMNS))


def upsert_stored(main: DataFrame, delta: DataFrame, folder: str) -> DataFrame:
    """The default upsert of a delta that is first written to ``folder``.

    The delta is computed once, and its size is known when the upsert is planned: the keys of a small one
    are sent to main, which then stays where it is.
    """
    delta.write.parquet(folder)
    return upsert(main, main.sparkSession.read.parquet(folder))


def incremental_load(main: DataFrame, staging: DataFrame, cursor: int | dt.datetime | None, folder: str,
                     lookback: dt.timedelta = DEFAULT_LOOKBACK) -> DataFrame:
    """Main after one incremental load of the staged rows newer than ``cursor - lookback``, kept in ``folder``."""
    return upsert_stored(main, latest_per_key(incremental_filter(staging, cursor, lookback)), folder)


def load_table(spark: SparkSession, table: str, rows: DataFrame) -> None:
    """Replace the rows of a new, empty catalog table (used to import landed tables)."""
    align_to_buckets(spark, table, rows).write.insertInto(table, overwrite=True)
