"""Jobs over a folder of landed tables.

Each function takes a SparkSession and the folder holding the landed tables (portal_pages,
crawl_runs, crawl_cursors, topic_messages, registration_staging, registrations, one Parquet
file each) and returns the job's result as a DataFrame.  Jobs that keep tables (staging, main,
cursors, topics) first import the landed rows into a fresh database under the session's shared
work folder, run there, and return what they wrote.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark import workspace
from tidemark.functions import iso_instant
from tidemark.operators import companies, dashboard, drift, families, history, incremental, items, keyed, merge, messages, quality, reconcile
from tidemark.plans import crawl as crawl_job
from tidemark.plans import live_crawl as live
from tidemark.plans import refresh
from tidemark.plans.drain import drain
from tidemark.plans.publish_log import PublishLog
from tidemark.records import ADDRESS, COLUMNS, COUNTRY, FULL_ADDRESS, INT_COLUMNS, KEY, STAGING_COLUMNS, VERSION
from tidemark.sources import portal, topic as topics
from tidemark.sources.landed import read_table
from tidemark.sources.page_requests import replayed_portal
from tidemark.streaming.batches import run_to_end
from tidemark.streaming.main_stream import start_main_stream
from tidemark.streaming.downtime import SLOTS, downtimes, start_downtime_watch
from tidemark.streaming.staging_stream import (
    create_malformed_table, create_rejects_table, start_jdbc_staging_stream, start_staging_stream,
)
from tidemark.streaming.withdrawals import create_alerts_table, start_withdrawal_watch
from tidemark.tables import catalog
from tidemark.tables.snapshots import publish
from tidemark.tables.staging import append_batches

TOPIC = "all_data"
DEFAULT_JOB = "registry_crawl"
#: The most that a micro-batch of a landed topic takes at once, unless a single file is larger.
BATCH_BYTES = 16 << 30
#: Rows of main that one bucket, and so one task of a drain, should hold.
ROWS_PER_BUCKET = 1_000_000


def _pages(spark: SparkSession, d: str) -> DataFrame:
    return read_table(spark, d, "portal_pages")


def _unwrapped(spark: SparkSession, d: str) -> DataFrame:
    return portal.page_unwrap(portal.chosen_documents(_pages(spark, d)))


def _topic(spark: SparkSession, d: str) -> DataFrame:
    return read_table(spark, d, "topic_messages").where(F.col("topic") == F.lit(TOPIC))


def _expanded(spark: SparkSession, d: str) -> DataFrame:
    return messages.expand_struct(messages.explode_records(messages.parse_json_arrays(_topic(spark, d))))


def _staging(spark: SparkSession, d: str) -> DataFrame:
    return read_table(spark, d, "registration_staging")


def _main(spark: SparkSession, d: str) -> DataFrame:
    return read_table(spark, d, "registrations")


# ---- landed pages -------------------------------------------------------------------------

def scan_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The chosen attempt of every expected page: run_id, page_offset, attempt, body.  Runs without a
    usable count, which have no pages here, are listed in a folder of their own."""
    portal.runs_without_count(_pages(spark, tables_dir)).write.parquet(f"{workspace.new_folder(spark, 'scan')}/runs_without_count")
    return portal.paged_scan(_pages(spark, tables_dir))


def unwrap_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per item of every chosen page: run_id, page_offset, pos, total_count, item_null, item_id."""
    u = _unwrapped(spark, tables_dir)
    return u.select("run_id", "page_offset", "pos", "total_count",
                    F.col("item").isNull().alias("item_null"), F.col("item")["id"].alias("item_id"))


def run_count_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each run's count from its count probe: run_id, job_name, total_count."""
    return portal.run_total_count(read_table(spark, tables_dir, "crawl_runs"), _pages(spark, tables_dir))


def pending_page_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pages each run still has to fetch: run_id, page_size, page_offset."""
    judged = portal.judged_attempts(_pages(spark, tables_dir), f"{workspace.new_folder(spark, 'pending')}/attempts")
    return portal.pending_from_attempts(read_table(spark, tables_dir, "crawl_runs"), judged, portal.run_counts(judged))


def retry_round_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first good fetch round of every expected page (NULL after three rounds)."""
    return portal.retry_rounds(_pages(spark, tables_dir), max_rounds=3)


def flat_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flat text records of the non-NULL items of every chosen page."""
    return items.flatten_records(_unwrapped(spark, tables_dir))


def active_item_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Items flagged active (JSON true): run_id, page_offset, pos, soDangKy."""
    return items.active_items(portal.paged_scan(_pages(spark, tables_dir)))


def item_reasons(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write valid and rejected items apart, and list every item with its reject reason, NULL when valid."""
    written = items.write_split(_unwrapped(spark, tables_dir), workspace.new_folder(spark, "split-items"))
    return written.select("run_id", "page_offset", "pos", F.col("item")[KEY].alias(KEY), "reason")


def full_addresses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The derived full address of every flat record."""
    flat = items.flatten_records(_unwrapped(spark, tables_dir))
    return flat.select("run_id", "page_offset", "pos", ADDRESS, COUNTRY, FULL_ADDRESS)


def item_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each item's modification time text and its UTC instant."""
    flat = items.flatten_records(_unwrapped(spark, tables_dir))
    return flat.select("run_id", "page_offset", "pos", F.col(VERSION).alias("raw"), iso_instant(VERSION).alias("version"))


def page_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every chosen page's valid items packed as one JSON array message."""
    return messages.pack_json_arrays(portal.chosen_documents(_pages(spark, tables_dir)))


def reject_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected items per run and reason."""
    return quality.reject_summary(items.split_invalid(_unwrapped(spark, tables_dir)))


def repeated_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Registrations served at two or more positions within one run."""
    return quality.repeated_items_per_run(_unwrapped(spark, tables_dir))


def malformed_page_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed attempts that are not usable responses, with the kind of failure."""
    return quality.malformed_pages(_pages(spark, tables_dir))


def crawl_run_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-run crawl summary: counts of pages and items and whether the run is complete."""
    return crawl_job.run_summary(_pages(spark, tables_dir), read_table(spark, tables_dir, "crawl_runs"),
                                 read_table(spark, tables_dir, "crawl_cursors"))


def crawl_fetch_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run: requests landed, failed responses, first and last fetch and the seconds between."""
    return crawl_job.fetch_report(_pages(spark, tables_dir), read_table(spark, tables_dir, "crawl_runs"))


# ---- cursors ------------------------------------------------------------------------------

def run_cursor_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each run's job cursor by exact job name."""
    return incremental.cursor_lookup(read_table(spark, tables_dir, "crawl_runs"),
                                     read_table(spark, tables_dir, "crawl_cursors"))


def import_cursors(spark: SparkSession, tables_dir: str, db: str) -> str:
    """Import the landed cursor table into database ``db``; return its qualified name."""
    table = f"`{db}`.crawl_cursors"
    catalog.create_cursor_table(spark, table)
    refresh.load_table(spark, table, read_table(spark, tables_dir, "crawl_cursors").select("job_name", "last_crawl_time"))
    return table


def advanced_cursors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cursor table after a crawl has published every run's messages and moved every job to the
    start of its latest complete run."""
    cursors = import_cursors(spark, tables_dir, workspace.new_database(spark, "cursors"))
    work = workspace.new_folder(spark, "cursors-crawl")
    crawl_job.crawl(spark, _pages(spark, tables_dir), read_table(spark, tables_dir, "crawl_runs"), cursors, work, TOPIC,
                    topic_folder=f"{work}/topic")
    return spark.table(cursors)


# ---- the crawl ----------------------------------------------------------------------------

def crawl_to_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the crawl job over every landed run; return its messages (run_id, page_offset, value)."""
    db = workspace.new_database(spark, "crawl")
    cursors = import_cursors(spark, tables_dir, db)
    work = workspace.new_folder(spark, "crawl-out")
    result = crawl_job.crawl(spark, _pages(spark, tables_dir), read_table(spark, tables_dir, "crawl_runs"),
                             cursors, work, TOPIC, topic_folder=f"{work}/topic")
    return result.messages


def crawl_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the crawl job and return the items it quarantined: run_id, page_offset, pos,
    soDangKy and reason."""
    db = workspace.new_database(spark, "crawl_rejects")
    cursors = import_cursors(spark, tables_dir, db)
    work = workspace.new_folder(spark, "crawl-rejects")
    result = crawl_job.crawl(spark, _pages(spark, tables_dir), read_table(spark, tables_dir, "crawl_runs"),
                             cursors, work, TOPIC, topic_folder=f"{work}/topic")
    return spark.read.parquet(result.rejects)


def live_crawl(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Crawl every listed run again, live, with the landed pages as the portal; per run its state, the
    cursor it used and what it published."""
    db, work = workspace.new_database(spark, "live_crawl"), workspace.new_folder(spark, "live-crawl")
    store = live.CrawlStore(f"`{db}`.crawl_runs", f"`{db}`.crawl_rejects", import_cursors(spark, tables_dir, db), f"{work}/pages",
                            PublishLog(spark, f"{work}/published", TOPIC, f"{work}/topic"))
    live.create_crawl_tables(spark, store.runs, store.rejects)
    # By run, so that no run's requests read the pages of all others.
    landed = _pages(spark, tables_dir)
    landed.write.partitionBy("run_id").parquet(f"{work}/portal")
    pages = spark.read.schema(landed.schema).parquet(f"{work}/portal")
    attempts = landed.agg(F.max("attempt")).first()[0] or 1
    return live.crawl_runs(spark, replayed_portal(pages), read_table(spark, tables_dir, "crawl_runs"), store, attempts)


# ---- messages -----------------------------------------------------------------------------

def message_arrays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each message decodes, with its element and null-element counts."""
    return messages.parse_json_arrays(_topic(spark, tables_dir)).select("msg_offset", "n_records", "n_null")


def message_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per record of each decoded message."""
    ex = messages.explode_records(messages.parse_json_arrays(_topic(spark, tables_dir)))
    return ex.select("msg_offset", "pos", F.col("record").isNull().alias("record_null"), F.col("record")[KEY].alias(KEY))


def expanded_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 29 record fields as columns, times parsed."""
    return _expanded(spark, tables_dir)


def cast_record_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The four id and code fields cast to INT."""
    return messages.cast_ints(_expanded(spark, tables_dir)).select("msg_offset", "pos", *INT_COLUMNS)


def cast_failure_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per integer field, non-NULL texts and how many the cast turns into NULL."""
    return quality.cast_failures(_expanded(spark, tables_dir))


def malformed_message_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages that yield no records for a reason other than being empty, written with their bytes
    to a folder of rejects and listed from there."""
    rejects = f"{workspace.new_folder(spark, 'malformed')}/rejects"
    quality.malformed_messages(_topic(spark, tables_dir), "value").write.parquet(rejects)
    return spark.read.parquet(rejects).drop("value")


def repeated_message_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Non-empty message values landed at two or more offsets."""
    return quality.repeated_messages(_topic(spark, tables_dir))


def message_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid records packed per page and parsed back: run_id, page_offset, pos, soDangKy,
    fullAddress, lastModificationTime."""
    packed = messages.pack_json_arrays(portal.chosen_documents(_pages(spark, tables_dir)))
    decoded = packed.select("run_id", "page_offset", F.posexplode(messages.decode_records("value")).alias("pos", "r"))
    return decoded.select("run_id", "page_offset", "pos", F.col("r")[KEY].alias(KEY),
                          F.col("r")[FULL_ADDRESS].alias(FULL_ADDRESS), iso_instant(F.col("r")[VERSION]).alias(VERSION))


def republish_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the landed topic's values to a new file-backed topic and read them back."""
    folder = workspace.new_folder(spark, "topic")
    topics.publish(spark, _topic(spark, tables_dir).select("msg_offset", "value"), TOPIC, order_by=("msg_offset",),
                   folder=folder)
    return topics.read_topic(spark, folder, TOPIC).select("value")


# ---- streams ------------------------------------------------------------------------------

def _landed_topic_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landed topic as a stream, whether it is one file or a folder of files."""
    landed = f"{tables_dir}/topic_messages.parquet"
    if any(f.endswith("/topic_messages.parquet") for f in spark.read.parquet(landed).inputFiles()):
        return topics.read_topic_stream(spark, TOPIC, folder=tables_dir, file_glob="topic_messages.parquet", max_bytes_per_trigger=BATCH_BYTES)
    return topics.read_topic_stream(spark, TOPIC, folder=landed, max_bytes_per_trigger=BATCH_BYTES)


def stream_topic_backlog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Subscribe to the landed topic from its earliest message and deliver it unchanged."""
    work = workspace.new_folder(spark, "stream-source")
    stream = _landed_topic_stream(spark, tables_dir).select("msg_offset", "msg_partition", "msg_ts", "value")
    q = (stream.writeStream.format("parquet").option("path", f"{work}/out")
         .option("checkpointLocation", f"{work}/checkpoint").trigger(availableNow=True).start())
    run_to_end(q)
    return spark.read.parquet(f"{work}/out")


def new_ingest_tables(spark: SparkSession, label: str, main_rows: int = 0) -> tuple[str, str, str, str]:
    """A fresh database with empty main, staging and staging-rejects tables; returns
    (database, main, staging, rejects) as qualified names.  Main gets buckets for ``main_rows`` rows."""
    db = workspace.new_database(spark, label)
    main, staging, rejects = f"`{db}`.registrations", f"`{db}`.registration_staging", f"`{db}`.staging_rejects"
    catalog.create_tables(spark, main, staging, max(catalog.DEFAULT_MAIN_BUCKETS, main_rows // ROWS_PER_BUCKET))
    create_rejects_table(spark, rejects)
    return db, main, staging, rejects


def stream_topic_to_staging(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the staging stream over the landed topic's backlog; return staging."""
    _, _, staging, rejects = new_ingest_tables(spark, "stream")
    work = workspace.new_folder(spark, "stream-staging")
    run_to_end(start_staging_stream(_landed_topic_stream(spark, tables_dir), staging, f"{work}/checkpoint", rejects))
    return spark.table(staging)


def stream_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the staging stream over the landed topic and return the records it rejected for a
    NULL key: msg_offset, pos and the 29 typed record fields."""
    _, _, staging, rejects = new_ingest_tables(spark, "stream_rejects")
    work = workspace.new_folder(spark, "stream-rejects")
    run_to_end(start_staging_stream(_landed_topic_stream(spark, tables_dir), staging, f"{work}/checkpoint", rejects))
    return spark.table(rejects).drop("batch_id")


def stream_batch_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the staging stream over the landed topic; per micro-batch, the rows it staged, the
    distinct keys among them and the records it rejected for a NULL key: batch_id, n_staged,
    n_keys, n_rejected."""
    _, _, staging, rejects = new_ingest_tables(spark, "stream_report")
    work = workspace.new_folder(spark, "stream-report")
    run_to_end(start_staging_stream(_landed_topic_stream(spark, tables_dir), staging, f"{work}/checkpoint", rejects))
    staged = spark.table(staging).groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("n_staged"), F.countDistinct(KEY).alias("n_keys"))
    rejected = spark.table(rejects).groupBy("batch_id").agg(F.count(F.lit(1)).alias("n_rejected"))
    zero = F.lit(0).cast("bigint")
    return staged.join(rejected, "batch_id", "full_outer").select(
        "batch_id", F.coalesce("n_staged", zero).alias("n_staged"), F.coalesce("n_keys", zero).alias("n_keys"),
        F.coalesce("n_rejected", zero).alias("n_rejected"))


def stream_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A bounded staging run over the whole backlog, then a second bounded run on the same
    checkpoint, which finds nothing new; return staging."""
    _, _, staging, rejects = new_ingest_tables(spark, "backfill")
    checkpoint = f"{workspace.new_folder(spark, 'backfill')}/checkpoint"
    for _ in range(2):
        run_to_end(start_staging_stream(_landed_topic_stream(spark, tables_dir), staging, checkpoint, rejects))
    return spark.table(staging)


def stream_topic_to_main(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the landed topic straight into a copy of main, upserting per micro-batch."""
    _, main, _, _ = new_ingest_tables(spark, "stream-main")
    refresh.load_table(spark, main, _main(spark, tables_dir).select(*COLUMNS))
    checkpoint = f"{workspace.new_folder(spark, 'stream-main')}/checkpoint"
    run_to_end(start_main_stream(_landed_topic_stream(spark, tables_dir), main, checkpoint))
    return spark.table(main)


def stream_topic_to_database(spark: SparkSession, tables_dir: str, url: str | None = None, table: str | None = None,
                             properties: dict[str, str] | None = None) -> DataFrame:
    """Run the staging stream into a database table; return the table.

    Without ``url`` it is a database in this process's memory, which only local mode can reach.
    """
    if url is None:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("executors cannot reach a database in this process; pass the url of one that they can")
        url, properties = "jdbc:derby:memory:staging;create=true", {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"}
    table = table or f"STAGING_{uuid.uuid4().hex[:12]}"
    _, _, _, rejects = new_ingest_tables(spark, "jdbc")
    malformed = rejects.replace("staging_rejects", "malformed_messages")
    create_malformed_table(spark, malformed)
    checkpoint = f"{workspace.new_folder(spark, 'jdbc')}/checkpoint"
    run_to_end(start_jdbc_staging_stream(_landed_topic_stream(spark, tables_dir), url, table, checkpoint, rejects, malformed, properties))
    return spark.read.jdbc(url, table, properties=dict(properties or {})).select(*COLUMNS)


def downtime_report(spark: SparkSession, tables_dir: str, limit: dt.timedelta = dt.timedelta(hours=1)) -> DataFrame:
    """Watch the landed topic for spans of over ``limit`` without a message."""
    work = workspace.new_folder(spark, "downtime")
    run_to_end(start_downtime_watch(_landed_topic_stream(spark, tables_dir), f"{work}/slots", f"{work}/checkpoint", limit))
    return downtimes(spark.read.schema(SLOTS).parquet(f"{work}/slots"), limit)


def withdrawal_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Watch the landed topic for withdrawal letters of registrations that main holds no letter for."""
    alerts = f"`{workspace.new_database(spark, 'withdrawals')}`.alerts"
    create_alerts_table(spark, alerts)
    checkpoint = f"{workspace.new_folder(spark, 'withdrawals')}/checkpoint"
    run_to_end(start_withdrawal_watch(_landed_topic_stream(spark, tables_dir), _main(spark, tables_dir), alerts, checkpoint))
    return spark.table(alerts).drop("batch_id")


# ---- staging ------------------------------------------------------------------------------

def staging_append_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the landed staged batches to a new staging table, one partition per batch."""
    _, _, staging, _ = new_ingest_tables(spark, "append")
    append_batches(spark, staging, _staging(spark, tables_dir))
    return spark.table(staging).select(*STAGING_COLUMNS)


def staging_without_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staging with a column named id removed (absent names are ignored)."""
    return _staging(spark, tables_dir).drop("id")


def staging_dedup_by_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One arbitrary row per key within each batch."""
    return keyed.dedup_by_key(_staging(spark, tables_dir))


def staging_latest_per_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest row per key within each batch."""
    return keyed.latest_per_key_per_batch(_staging(spark, tables_dir))


def staging_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest row per key over all of staging (the merge delta)."""
    return keyed.latest_per_key(_staging(spark, tables_dir))


def staging_batch_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per staged batch: rows, keys, repeats, NULL versions and version range."""
    return quality.staging_batch_summary(_staging(spark, tables_dir))


def key_violation_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Key values that are NULL or repeated, in main and in staging."""
    return quality.key_violations(_main(spark, tables_dir), "registrations").unionByName(
        quality.key_violations(_staging(spark, tables_dir), "registration_staging"))


def staged_since_cursor(spark: SparkSession, tables_dir: str, job_name: str = DEFAULT_JOB) -> DataFrame:
    """Staged rows modified after the job's cursor minus one day."""
    cursor = incremental.lookup_cursor(read_table(spark, tables_dir, "crawl_cursors"), job_name)
    return incremental.incremental_filter(_staging(spark, tables_dir), cursor)


# ---- merging ------------------------------------------------------------------------------

def _delta(spark: SparkSession, d: str) -> DataFrame:
    return keyed.latest_per_key(_staging(spark, d))


def upsert_staged(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main with the newest staged row per key upserted."""
    return refresh.upsert_stored(_main(spark, tables_dir).select(*COLUMNS), _delta(spark, tables_dir), f"{workspace.new_folder(spark, 'upsert')}/delta")


def upsert_staged_if_newer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main with the delta upserted only where it is strictly newer."""
    return merge.upsert_only_if_newer(_main(spark, tables_dir).select(*COLUMNS), _delta(spark, tables_dir))


def upsert_actions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each key of the load: inserted, overwritten or untouched."""
    return merge.change_summary(_main(spark, tables_dir), _delta(spark, tables_dir))


def stale_update_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys where the default upsert would replace a newer main row with an older one."""
    return merge.stale_updates(_main(spark, tables_dir), _delta(spark, tables_dir))


def null_overwrite_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main values that the default upsert would overwrite with NULL."""
    return merge.null_overwrites(_main(spark, tables_dir), _delta(spark, tables_dir))


def incremental_upsert(spark: SparkSession, tables_dir: str, job_name: str = DEFAULT_JOB) -> DataFrame:
    """Main after one incremental load of the rows staged since the job's cursor minus one day."""
    cursor = incremental.lookup_cursor(read_table(spark, tables_dir, "crawl_cursors"), job_name)
    return refresh.incremental_load(_main(spark, tables_dir).select(*COLUMNS), _staging(spark, tables_dir), cursor,
                                    f"{workspace.new_folder(spark, 'incremental')}/delta")


def _import_main_and_staging(spark: SparkSession, tables_dir: str, label: str) -> tuple[str, str, str]:
    # A drain adds at most as many keys as staging has rows.
    rows = _main(spark, tables_dir).count() + _staging(spark, tables_dir).count()
    db, main, staging, _ = new_ingest_tables(spark, label, rows)
    refresh.load_table(spark, main, _main(spark, tables_dir).select(*COLUMNS))
    append_batches(spark, staging, _staging(spark, tables_dir))
    return db, main, staging


def drain_staging(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Import main and staging, drain every staged batch into main, return the new main."""
    _, main, staging = _import_main_and_staging(spark, tables_dir, "drain")
    drain(spark, main, staging)
    return spark.table(main)


def create_tables_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Create main and staging, import the landed rows, create them again (a no-op), and list
    the columns of both tables: table_name, position, column_name, data_type."""
    db, main, staging, _ = new_ingest_tables(spark, "tables", _main(spark, tables_dir).count())
    refresh.load_table(spark, main, _main(spark, tables_dir).select(*COLUMNS))
    append_batches(spark, staging, _staging(spark, tables_dir))
    catalog.create_tables(spark, main, staging)
    rows = []
    for name, table in (("registrations", main), ("registration_staging", staging)):
        for pos, (col, typ) in enumerate(catalog.table_columns(spark, table), start=1):
            rows.append((name, pos, col, typ))
    return spark.createDataFrame(rows, "table_name string, position int, column_name string, data_type string")


def initial_full_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First load of every listed run into an empty main table with no cursors; return main."""
    # Every page holds up to DATA_PAGE_SIZE items.
    db, main, staging, _ = new_ingest_tables(spark, "initial", _pages(spark, tables_dir).count() * portal.DATA_PAGE_SIZE)
    cursors = f"`{db}`.crawl_cursors"
    catalog.create_cursor_table(spark, cursors)
    runs = read_table(spark, tables_dir, "crawl_runs")
    pages = _pages(spark, tables_dir).join(runs, "run_id", "left_semi")
    publish(spark, main, catalog.align_to_buckets(spark, main, refresh.initial_load_rows(pages)), merged=[], key=KEY)
    done = crawl_job.complete_runs(runs, portal.pending_pages(runs, pages))
    publish(spark, cursors, incremental.advance_cursors(spark.table(cursors), done), merged=[], key="job_name")
    return spark.table(main)


def end_to_end_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Crawl every landed run to a topic, stream the topic into staging, drain staging into a
    copy of main; return main."""
    rows = _main(spark, tables_dir).count() + _pages(spark, tables_dir).count() * portal.DATA_PAGE_SIZE
    db, main, staging, rejects = new_ingest_tables(spark, "refresh", rows)
    refresh.load_table(spark, main, _main(spark, tables_dir).select(*COLUMNS))
    cursors = import_cursors(spark, tables_dir, db)
    work = workspace.new_folder(spark, "refresh")
    topic_folder = f"{work}/topic"
    crawl_job.crawl(spark, _pages(spark, tables_dir), read_table(spark, tables_dir, "crawl_runs"), cursors,
                    work, TOPIC, topic_folder=topic_folder)
    stream = topics.read_topic_stream(spark, TOPIC, folder=topic_folder, max_files_per_trigger=1000)
    run_to_end(start_staging_stream(stream, staging, f"{work}/checkpoint", rejects))
    drain(spark, main, staging)
    return spark.table(main)


# ---- reports on main ----------------------------------------------------------------------

def registration_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every known version of every registration with the time until which it was current.  Rows
    without a version are written to a folder of their own."""
    rows = _main(spark, tables_dir).select(*COLUMNS).unionByName(_staging(spark, tables_dir).select(*COLUMNS))
    rows.where(F.col(VERSION).isNull()).write.parquet(f"{workspace.new_folder(spark, 'history')}/undated")
    return history.version_spans(rows)


def family_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per registration the family that its former numbers place it in, and the family's latest number."""
    return families.registration_families(_main(spark, tables_dir))


def reconciliation_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main compared with the items of the latest complete crawl; no rows without one."""
    runs, pages = read_table(spark, tables_dir, "crawl_runs"), _pages(spark, tables_dir)
    latest = crawl_job.complete_runs(runs, portal.pending_pages(runs, pages)).orderBy(F.desc("started_at"), F.desc("run_id")).first()
    crawled = pages.where(F.lit(False) if latest is None else F.col("run_id") == latest["run_id"])
    main = _main(spark, tables_dir).where(F.lit(latest is not None))
    return reconcile.reconcile(main, portal.page_unwrap(portal.chosen_documents(crawled)))


def registration_dashboard(spark: SparkSession, tables_dir: str,
                           day: dt.datetime = dt.datetime(2025, 7, 20, tzinfo=dt.timezone.utc)) -> DataFrame:
    """Registrations by country, form, class and issue year, and how many were valid on ``day``."""
    return dashboard.dashboard(_main(spark, tables_dir), day)


def field_drift_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run, the item fields that are new, missing or of another type than the record mapping expects."""
    return drift.field_drift(portal.paged_scan(_pages(spark, tables_dir)))


def company_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The companies that main names, with their latest details."""
    return companies.company_directory(_main(spark, tables_dir))
