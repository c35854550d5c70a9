"""Reference SQL (DuckDB dialect) stating what the landed-table jobs return.

Each ``*_SQL`` constant is one self-contained SELECT over the landed tables registered as views
under their own names.  Tests run it in DuckDB and compare it with the Spark job's result.
Shared pieces (choosing page attempts, unwrapping items, reading JSON leaves as text, the
strict ISO-8601 rule, newest-per-key) are fragments composed below.
"""

from __future__ import annotations

from tidemark.records import COLUMNS, INT_COLUMNS, KEY, NESTED_OBJECTS, RECORD_FIELDS, TIME_COLUMNS
from tidemark.functions.integers import DECIMAL_PATTERN, FRACTION_ONLY_PATTERN
from tidemark.functions.timestamps import ISO_PATTERN


def _iso(expr: str) -> str:
    """Strict ISO-8601 text to TIMESTAMPTZ, NULL when not accepted."""
    p = ISO_PATTERN
    zone = f"regexp_extract({expr}, '{p}', 6)"
    time = f"regexp_extract({expr}, '{p}', 3)"
    canon = (
        f"regexp_extract({expr}, '{p}', 1) || 'T' || CASE WHEN {time} = '' THEN '00:00:00' ELSE {time} END"
        f" || '.' || rpad(substr(regexp_extract({expr}, '{p}', 5), 1, 6), 6, '0')"
        f" || CASE WHEN {zone} IN ('', 'Z') THEN '+00:00' ELSE {zone} END"
    )
    return f"(CASE WHEN regexp_full_match({expr}, '{p}') THEN TRY_CAST({canon} AS TIMESTAMPTZ) END)"


def _int(expr: str) -> str:
    """Lenient text to 32-bit integer, NULL when unreadable or out of range."""
    return (
        f"(CASE WHEN regexp_full_match({expr}, '{DECIMAL_PATTERN}') "
        f"THEN TRY_CAST(regexp_extract({expr}, '{DECIMAL_PATTERN}', 1) AS INTEGER) "
        f"WHEN regexp_full_match({expr}, '{FRACTION_ONLY_PATTERN}') THEN 0 END)"
    )


def _leaf(item: str, name: str) -> str:
    """A record field's text picked out of a JSON item (NULL nested objects give NULL)."""
    for field, _, src in RECORD_FIELDS:
        if field == name and src is not None:
            obj, leaf = src
            if obj is None:
                return f"json_extract_string({item}, '$.\"{leaf}\"')"
            return (f"(CASE WHEN json_type({item}, '$.\"{obj}\"') = 'OBJECT' "
                    f"THEN json_extract_string({item}, '$.\"{obj}\".\"{leaf}\"') END)")
    raise KeyError(name)


def _full_address(addr: str, country: str) -> str:
    return (f"(CASE WHEN {addr} IS NULL OR {country} IS NULL THEN NULL WHEN strpos({addr}, {country}) > 0 "
            f"THEN {addr} ELSE {addr} || ', ' || {country} END)")


def _flat(item: str) -> list[str]:
    out = []
    for name, _, src in RECORD_FIELDS:
        if src is None:
            out.append(f"{_full_address(_leaf(item, 'diaChiSanXuat'), _leaf(item, 'nuocSanXuat'))} AS \"{name}\"")
        else:
            out.append(f"{_leaf(item, name)} AS \"{name}\"")
    return out


def _reason(item: str) -> str:
    missing = " OR ".join([f"json_type({item}) = 'NULL'"] + [
        f"coalesce(json_type({item}, '$.\"{o}\"'), 'NULL') <> 'OBJECT'" for o in NESTED_OBJECTS])
    null_addr = f"{_leaf(item, 'diaChiSanXuat')} IS NULL OR {_leaf(item, 'nuocSanXuat')} IS NULL"
    return (f"(CASE WHEN {missing} THEN 'missing_object' WHEN {null_addr} THEN 'null_address' "
            f"WHEN {_iso(_leaf(item, 'lastModificationTime'))} IS NULL THEN 'bad_version' "
            f"WHEN {_leaf(item, KEY)} IS NULL THEN 'null_key' END)")


# Page attempts judged good or not, run counts, expected offsets and the chosen attempts.
PAGES_CTE = """
attempts AS (
  SELECT page_id, run_id, page_offset, page_size, attempt, fetched_at, http_status, body,
         CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT' THEN body::JSON END AS doc
  FROM portal_pages
),
judged AS (
  SELECT *,
    coalesce(http_status = 200, false)
      AND coalesce(json_type(doc, '$.result') = 'OBJECT', false)
      AND coalesce(json_type(doc, '$.result.items') = 'ARRAY', false) AS good
  FROM attempts
),
probe AS (
  SELECT run_id,
    CASE WHEN json_type(doc, '$.result.totalCount') IN ('UBIGINT', 'BIGINT')
         THEN TRY_CAST(json_extract_string(doc, '$.result.totalCount') AS BIGINT) END AS total_count,
    row_number() OVER (PARTITION BY run_id ORDER BY attempt, page_id) AS rn
  FROM judged WHERE page_size = 10 AND good
),
counts AS (SELECT run_id, total_count FROM probe WHERE rn = 1 AND total_count IS NOT NULL),
expected AS (
  SELECT run_id, CAST(o AS BIGINT) AS page_offset
  FROM counts, LATERAL (SELECT unnest(generate_series(0, CAST(floor((total_count + 99) / 100) * 100 AS BIGINT), 100)) AS o)
  WHERE floor((total_count + 99) / 100) * 100 >= 0
),
good_data AS (
  SELECT j.*, c.total_count FROM judged j JOIN counts c USING (run_id)
  WHERE j.page_size = 100 AND j.good AND j.page_offset >= 0 AND j.page_offset % 100 = 0
    AND j.page_offset < c.total_count + 100
),
chosen AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY run_id, page_offset ORDER BY attempt, page_id) AS rn2 FROM good_data
  ) WHERE rn2 = 1
),
unwrapped AS (
  SELECT c.run_id, c.page_offset, CAST(i.pos AS INTEGER) AS pos,
         CASE WHEN json_type(c.doc, '$.result.totalCount') IN ('UBIGINT', 'BIGINT')
              THEN TRY_CAST(json_extract_string(c.doc, '$.result.totalCount') AS BIGINT) END AS total_count,
         json_extract(c.doc, '$.result.items[' || i.pos || ']') AS item
  FROM chosen c, LATERAL (SELECT unnest(range(CAST(json_array_length(c.doc, '$.result.items') AS BIGINT))) AS pos) i
)
"""

FLAT_CTE = f"""
flat AS (
  SELECT run_id, page_offset, pos, {", ".join(_flat("item"))}, {_reason("item")} AS reason
  FROM unwrapped WHERE json_type(item) <> 'NULL'
)
"""

PAGED_SCAN_SQL = f"WITH {PAGES_CTE} SELECT run_id, page_offset, attempt, body FROM chosen"

RUN_TOTAL_COUNT_SQL = f"""WITH {PAGES_CTE}
SELECT r.run_id, r.job_name, c.total_count FROM crawl_runs r LEFT JOIN counts c USING (run_id)"""

PAGE_UNWRAP_SQL = f"""WITH {PAGES_CTE}
SELECT run_id, page_offset, pos, total_count, json_type(item) = 'NULL' AS item_null,
       {_leaf('item', 'idThuoc')} AS item_id
FROM unwrapped"""

PENDING_PAGES_SQL = f"""WITH {PAGES_CTE},
run_counts AS (SELECT c.* FROM counts c WHERE c.run_id IN (SELECT run_id FROM crawl_runs))
SELECT e.run_id, 100 AS page_size, e.page_offset FROM expected e
WHERE e.run_id IN (SELECT run_id FROM run_counts)
  AND NOT EXISTS (SELECT 1 FROM good_data g WHERE g.run_id = e.run_id AND g.page_offset = e.page_offset)
UNION ALL
SELECT r.run_id, 10 AS page_size, CAST(0 AS BIGINT) AS page_offset FROM crawl_runs r
WHERE r.run_id NOT IN (SELECT run_id FROM counts)"""

RETRY_UNTIL_COMPLETE_SQL = f"""WITH {PAGES_CTE},
first_good AS (SELECT run_id, page_offset, min(attempt) AS good_round FROM good_data
               WHERE attempt BETWEEN 1 AND 3 GROUP BY run_id, page_offset)
SELECT e.run_id, e.page_offset, f.good_round FROM expected e LEFT JOIN first_good f USING (run_id, page_offset)"""

FLATTEN_RECORDS_SQL = f"""WITH {PAGES_CTE}, {FLAT_CTE}
SELECT run_id, page_offset, pos, {", ".join(f'"{c}"' for c in COLUMNS)} FROM flat"""

SPLIT_INVALID_SQL = f"""WITH {PAGES_CTE}
SELECT run_id, page_offset, pos, {_leaf('item', KEY)} AS "{KEY}", {_reason('item')} AS reason FROM unwrapped"""

FULL_ADDRESS_SQL = f"""WITH {PAGES_CTE}, {FLAT_CTE}
SELECT run_id, page_offset, pos, "diaChiSanXuat", "nuocSanXuat", "fullAddress" FROM flat"""

NORMALIZE_TIMESTAMPS_SQL = f"""WITH {PAGES_CTE}, {FLAT_CTE}
SELECT run_id, page_offset, pos, "lastModificationTime" AS raw, {_iso('"lastModificationTime"')} AS version FROM flat"""

CRAWL_REJECTS_SQL = f"""WITH {PAGES_CTE}
SELECT * FROM (SELECT run_id, page_offset, pos, {_leaf('item', KEY)} AS "{KEY}", {_reason('item')} AS reason
               FROM unwrapped) WHERE reason IS NOT NULL"""

REJECT_SUMMARY_SQL = f"""WITH {PAGES_CTE}, split AS (SELECT run_id, {_reason('item')} AS reason FROM unwrapped)
SELECT run_id, reason, count(*) AS n_items FROM split WHERE reason IS NOT NULL GROUP BY run_id, reason"""

REPEATED_ITEMS_PER_RUN_SQL = f"""WITH {PAGES_CTE}, served AS (
  SELECT run_id, {_leaf('item', KEY)} AS k FROM unwrapped WHERE json_type(item) <> 'NULL')
SELECT run_id, k AS "{KEY}", count(*) AS n_items FROM served WHERE k IS NOT NULL GROUP BY run_id, k HAVING count(*) >= 2"""

SOURCE_FILTER_SQL = f"""WITH {PAGES_CTE}
SELECT run_id, page_offset, pos, {_leaf('item', KEY)} AS "{KEY}" FROM unwrapped
WHERE json_type(item) = 'OBJECT' AND json_type(item, '$.kichHoat') = 'BOOLEAN'
  AND json_extract_string(item, '$.kichHoat') = 'true'"""

MALFORMED_PAGES_SQL = f"""WITH {PAGES_CTE}
SELECT page_id, run_id, page_offset, page_size, attempt,
  CASE WHEN http_status IS NULL OR http_status <> 200 THEN 'http_error'
       WHEN doc IS NULL THEN 'unparseable' ELSE 'no_result' END AS problem
FROM judged WHERE NOT good"""

CRAWL_FETCH_REPORT_SQL = f"""WITH {PAGES_CTE},
per_run AS (SELECT run_id, count(*) AS n_requests, count(*) FILTER (WHERE NOT good) AS n_failed,
                   min(fetched_at) AS first_fetch_at, max(fetched_at) AS last_fetch_at FROM judged GROUP BY run_id)
SELECT r.run_id, r.job_name, r.state, coalesce(p.n_requests, 0) AS n_requests, coalesce(p.n_failed, 0) AS n_failed,
  p.first_fetch_at, p.last_fetch_at,
  CAST(epoch_us(p.last_fetch_at) - epoch_us(p.first_fetch_at) AS DOUBLE) / 1000000.0 AS fetch_seconds
FROM crawl_runs r LEFT JOIN per_run p USING (run_id)"""

_CURSORS = "SELECT job_name, last_crawl_time FROM crawl_cursors"

CURSOR_LOOKUP_SQL = f"""SELECT r.run_id, r.job_name, c.last_crawl_time
FROM crawl_runs r LEFT JOIN ({_CURSORS}) c ON c.job_name = r.job_name"""


def _keep_recent(item: str) -> str:
    v = _iso(_leaf(item, "lastModificationTime"))
    return f"(cur.cursor IS NULL OR {v} > cur.cursor - INTERVAL 24 HOUR)"


_RUN_CURSORS = f"""run_cursor AS (
  SELECT r.run_id, r.job_name, r.state, r.started_at, c.last_crawl_time AS cursor
  FROM crawl_runs r LEFT JOIN ({_CURSORS}) c ON c.job_name = r.job_name
)"""

_PACK = """
packed AS (
  SELECT c.run_id, c.page_offset,
    CAST(coalesce(to_json(list(json_object({fields}) ORDER BY u.pos)
                     FILTER (WHERE {keep})), '[]') AS VARCHAR) AS value_text
  FROM chosen c {cursor_join}
  LEFT JOIN (SELECT u.*, {reason} AS reason FROM unwrapped u) u
    ON u.run_id = c.run_id AND u.page_offset = c.page_offset AND u.reason IS NULL
  GROUP BY c.run_id, c.page_offset{group_extra}
)
"""


def _pack(with_cursor: bool) -> str:
    fields = ", ".join(f"'{c}', {_flat('u.item')[i].rsplit(' AS ', 1)[0]}" for i, c in enumerate(COLUMNS))
    keep = "u.pos IS NOT NULL" + (f" AND {_keep_recent('u.item')}" if with_cursor else "")
    return _PACK.format(
        fields=fields,
        keep=keep,
        reason=_reason("u.item"),
        cursor_join="JOIN run_cursor cur ON cur.run_id = c.run_id" if with_cursor else "",
        group_extra=", cur.cursor" if with_cursor else "",
    )


PACK_JSON_ARRAYS_SQL = f"""WITH {PAGES_CTE}, {_pack(False)}
SELECT run_id, page_offset, encode(value_text) AS value FROM packed"""

CRAWL_TO_TOPIC_SQL = f"""WITH {PAGES_CTE}, {_RUN_CURSORS}, {_pack(True)}
SELECT run_id, page_offset, encode(value_text) AS value FROM packed"""

MESSAGE_ROUNDTRIP_SQL = f"""WITH {PAGES_CTE}, {FLAT_CTE}
SELECT run_id, page_offset,
  CAST(row_number() OVER (PARTITION BY run_id, page_offset ORDER BY pos) - 1 AS INTEGER) AS pos,
  "{KEY}", "fullAddress", {_iso('"lastModificationTime"')} AS "lastModificationTime"
FROM flat WHERE reason IS NULL"""

CRAWL_RUN_SUMMARY_SQL = f"""WITH {PAGES_CTE}, {_RUN_CURSORS},
pend AS (
  SELECT e.run_id, 100 AS page_size FROM expected e
  WHERE NOT EXISTS (SELECT 1 FROM good_data g WHERE g.run_id = e.run_id AND g.page_offset = e.page_offset)
  UNION ALL SELECT r.run_id, 10 FROM crawl_runs r WHERE r.run_id NOT IN (SELECT run_id FROM counts)
),
item_stats AS (
  SELECT u.run_id, count(*) AS n_items,
    count(*) FILTER (WHERE {_reason('u.item')} IS NULL) AS n_valid,
    count(*) FILTER (WHERE {_reason('u.item')} IS NULL AND {_keep_recent('u.item')}) AS n_kept
  FROM unwrapped u JOIN run_cursor cur ON cur.run_id = u.run_id GROUP BY u.run_id
)
SELECT rc.run_id, rc.job_name, rc.state, c.total_count,
  CAST((SELECT count(*) FROM expected e WHERE e.run_id = rc.run_id) AS BIGINT) AS pages_expected,
  CAST((SELECT count(*) FROM pend p WHERE p.run_id = rc.run_id AND p.page_size = 100) AS BIGINT) AS pages_pending,
  CAST(coalesce(s.n_items, 0) AS BIGINT) AS n_items, CAST(coalesce(s.n_valid, 0) AS BIGINT) AS n_valid,
  CAST(coalesce(s.n_kept, 0) AS BIGINT) AS n_kept,
  rc.state = 'success' AND NOT EXISTS (SELECT 1 FROM pend p WHERE p.run_id = rc.run_id) AS complete
FROM run_cursor rc LEFT JOIN counts c USING (run_id) LEFT JOIN item_stats s USING (run_id)"""

CURSOR_ADVANCE_SQL = f"""WITH {PAGES_CTE},
pend AS (
  SELECT e.run_id FROM expected e
  WHERE NOT EXISTS (SELECT 1 FROM good_data g WHERE g.run_id = e.run_id AND g.page_offset = e.page_offset)
  UNION ALL SELECT r.run_id FROM crawl_runs r WHERE r.run_id NOT IN (SELECT run_id FROM counts)
),
latest AS (
  SELECT job_name, max(started_at) AS last_crawl_time FROM crawl_runs
  WHERE state = 'success' AND run_id NOT IN (SELECT run_id FROM pend) GROUP BY job_name
)
SELECT job_name, last_crawl_time FROM latest
UNION ALL
SELECT job_name, last_crawl_time FROM crawl_cursors WHERE job_name NOT IN (SELECT job_name FROM latest)"""

# Runs in order, each with the start of its job's last earlier complete run, or else the stored cursor.
LIVE_CRAWL_SQL = f"""WITH {PAGES_CTE},
pend AS (
  SELECT e.run_id FROM expected e
  WHERE NOT EXISTS (SELECT 1 FROM good_data g WHERE g.run_id = e.run_id AND g.page_offset = e.page_offset)
  UNION ALL SELECT r.run_id FROM crawl_runs r WHERE r.run_id NOT IN (SELECT run_id FROM counts)
),
outcome AS (SELECT run_id, job_name, started_at, run_id NOT IN (SELECT run_id FROM pend) AS complete FROM crawl_runs),
run_cursor AS (
  SELECT o.run_id, o.job_name, o.complete, coalesce(
    last_value(CASE WHEN complete THEN started_at END IGNORE NULLS) OVER (
      PARTITION BY o.job_name ORDER BY started_at, run_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
    c.last_crawl_time) AS cursor
  FROM outcome o LEFT JOIN ({_CURSORS}) c ON c.job_name = o.job_name
),
kept AS (
  SELECT u.run_id, count(*) AS records FROM unwrapped u JOIN run_cursor cur ON cur.run_id = u.run_id
  WHERE {_reason('u.item')} IS NULL AND {_keep_recent('u.item')} GROUP BY u.run_id
)
SELECT cur.run_id, cur.job_name, CASE WHEN complete THEN 'success' ELSE 'failed' END AS state, cur.cursor AS cursor_used,
  (SELECT count(*) FROM chosen c WHERE c.run_id = cur.run_id) AS pages_published, coalesce(k.records, 0) AS records_published
FROM run_cursor cur LEFT JOIN kept k ON k.run_id = cur.run_id"""

# ---- messages -----------------------------------------------------------------------------

_MSG_CTE = """
msgs AS (
  SELECT msg_offset, msg_ts, value,
    CASE WHEN value IS NOT NULL AND json_valid(decode(value)) THEN decode(value)::JSON END AS doc
  FROM topic_messages WHERE topic = 'all_data'
),
decoded AS (
  SELECT msg_offset, msg_ts, value,
    CASE WHEN json_type(doc) = 'OBJECT' THEN json_array(doc)
         WHEN json_type(doc) = 'ARRAY' AND coalesce(list_bool_and(list_transform(json_type(doc, '$[*]'),
              lambda t: t IN ('OBJECT', 'NULL'))), true) THEN doc END AS arr
  FROM msgs
),
elements AS (
  SELECT d.msg_offset, CAST(i.pos AS INTEGER) AS pos, json_extract(d.arr, '$[' || i.pos || ']') AS rec
  FROM decoded d, LATERAL (SELECT unnest(range(CAST(json_array_length(d.arr) AS BIGINT))) AS pos) i
  WHERE d.arr IS NOT NULL
)
"""


def _wire(rec: str, name: str) -> str:
    return f"json_extract_string({rec}, '$.\"{name}\"')"


def _expanded_cols(rec: str) -> list[str]:
    return [f"{_iso(_wire(rec, c)) if c in TIME_COLUMNS else _wire(rec, c)} AS \"{c}\"" for c in COLUMNS]


PARSE_JSON_ARRAYS_SQL = f"""WITH {_MSG_CTE}
SELECT msg_offset,
  CAST(CASE WHEN arr IS NOT NULL THEN json_array_length(arr) END AS INTEGER) AS n_records,
  CAST(CASE WHEN arr IS NOT NULL THEN coalesce(list_count(list_filter(json_type(arr, '$[*]'), lambda t: t = 'NULL')), 0) END
       AS INTEGER) AS n_null
FROM decoded"""

EXPLODE_RECORDS_SQL = f"""WITH {_MSG_CTE}
SELECT msg_offset, pos, json_type(rec) = 'NULL' AS record_null, {_wire('rec', KEY)} AS "{KEY}" FROM elements"""

EXPAND_STRUCT_SQL = f"""WITH {_MSG_CTE}
SELECT msg_offset, pos, {", ".join(_expanded_cols('rec'))} FROM elements"""

CAST_COLUMNS_SQL = f"""WITH {_MSG_CTE}
SELECT msg_offset, pos, {", ".join(f'{_int(_wire("rec", c))} AS "{c}"' for c in INT_COLUMNS)} FROM elements"""

CAST_FAILURE_REPORT_SQL = f"""WITH {_MSG_CTE}
{" UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count({_wire('rec', c)}) AS n_values, "
    f"count(*) FILTER (WHERE {_wire('rec', c)} IS NOT NULL AND {_int(_wire('rec', c))} IS NULL) AS n_failed FROM elements"
    for c in INT_COLUMNS)}"""

MALFORMED_MESSAGES_SQL = f"""WITH {_MSG_CTE}
SELECT msg_offset, msg_ts, CASE WHEN value IS NULL THEN 'null_value' ELSE 'unparseable' END AS problem
FROM decoded WHERE arr IS NULL"""

REPEATED_MESSAGES_SQL = f"""WITH {_MSG_CTE}
SELECT min(msg_offset) AS first_offset, max(msg_offset) AS last_offset, count(*) AS n_copies
FROM decoded WHERE value IS NOT NULL AND arr IS NOT NULL AND json_array_length(arr) > 0
GROUP BY value HAVING count(*) >= 2"""

STREAM_REJECTS_SQL = f"""WITH {_MSG_CTE}
SELECT msg_offset, pos, {", ".join((f'{_int(_wire("rec", c))} AS "{c}"' if c in INT_COLUMNS else col) for c, col in zip(COLUMNS, _expanded_cols('rec')))}
FROM elements WHERE {_wire('rec', KEY)} IS NULL"""

# The landed topic is one file, so the staging stream takes it as a single micro-batch, id 0.
STREAM_BATCH_REPORT_SQL = f"""WITH {_MSG_CTE}
SELECT CAST(0 AS BIGINT) AS batch_id,
  count(DISTINCT {_wire('rec', KEY)}) AS n_staged, count(DISTINCT {_wire('rec', KEY)}) AS n_keys,
  count(*) FILTER (WHERE {_wire('rec', KEY)} IS NULL) AS n_rejected
FROM elements HAVING count(*) > 0"""

PUBLISH_MESSAGES_SQL = "SELECT value FROM topic_messages WHERE topic = 'all_data'"

STREAM_SOURCE_SQL = "SELECT msg_offset, msg_partition, msg_ts, value FROM topic_messages WHERE topic = 'all_data'"

# ---- staging and main ----------------------------------------------------------------------

# Quoted column lists of the record and of a staged row, and the quoted key column.
RECORD_COLUMN_LIST = ", ".join(f'"{c}"' for c in COLUMNS)
STAGING_COLUMN_LIST = RECORD_COLUMN_LIST + ', "batch_id"'
KEY_COLUMN = f"\"{KEY}\""
_TIEBREAK = ", ".join(f'"{c}" DESC NULLS LAST' for c in COLUMNS if c != KEY)


def newest_sql(partition: str, source: str, cols: str) -> str:
    """The newest row of ``source`` per ``partition`` (NULL version newest, ties broken on the
    other columns as the Spark job breaks them), projected to ``cols``."""
    return (f"SELECT {cols} FROM (SELECT *, row_number() OVER (PARTITION BY {partition} ORDER BY "
            f"\"lastModificationTime\" IS NULL DESC, \"lastModificationTime\" DESC NULLS LAST, {_TIEBREAK}) AS _rn "
            f"FROM {source}) WHERE _rn = 1")


LATEST_PER_KEY_SQL = newest_sql(f'"{KEY}"', "registration_staging", RECORD_COLUMN_LIST)

LATEST_PER_KEY_PER_BATCH_SQL = newest_sql(f'batch_id, "{KEY}"', "registration_staging", STAGING_COLUMN_LIST)

DROP_COLUMNS_SQL = f"SELECT {STAGING_COLUMN_LIST} FROM registration_staging"

STAGING_APPEND_SQL = DROP_COLUMNS_SQL


_DELTA = f"delta AS ({LATEST_PER_KEY_SQL})"

UPSERT_SQL = f"""WITH {_DELTA}
SELECT {RECORD_COLUMN_LIST} FROM registrations m WHERE NOT EXISTS (SELECT 1 FROM delta d WHERE d."{KEY}" = m."{KEY}")
UNION ALL SELECT {RECORD_COLUMN_LIST} FROM delta"""

STAGING_DRAIN_SQL = UPSERT_SQL

_NEWER = "(({a} IS NULL AND {b} IS NOT NULL) OR ({a} IS NOT NULL AND {b} IS NOT NULL AND {a} > {b}))"

UPSERT_ONLY_IF_NEWER_SQL = f"""WITH {_DELTA}
SELECT {", ".join(f'CASE WHEN m."{KEY}" IS NULL OR (d."{KEY}" IS NOT NULL AND ' + _NEWER.format(a='d."lastModificationTime"', b='m."lastModificationTime"') + f') THEN d."{c}" ELSE m."{c}" END AS "{c}"' for c in COLUMNS)}
FROM registrations m FULL OUTER JOIN delta d ON d."{KEY}" = m."{KEY}\""""

UPSERT_CHANGE_SUMMARY_SQL = f"""WITH {_DELTA}
SELECT coalesce(m."{KEY}", d."{KEY}") AS "{KEY}",
  CASE WHEN m."{KEY}" IS NULL THEN 'inserted' WHEN d."{KEY}" IS NULL THEN 'untouched' ELSE 'overwritten' END AS action
FROM (SELECT DISTINCT "{KEY}" FROM registrations) m FULL OUTER JOIN delta d ON d."{KEY}" = m."{KEY}\""""

STALE_UPDATE_AUDIT_SQL = f"""WITH {_DELTA}
SELECT m."{KEY}", m."lastModificationTime" AS main_version, d."lastModificationTime" AS staged_version
FROM registrations m JOIN delta d ON d."{KEY}" = m."{KEY}"
WHERE {_NEWER.format(a='m."lastModificationTime"', b='d."lastModificationTime"')}"""

NULL_OVERWRITE_AUDIT_SQL = f"""WITH {_DELTA}
{" UNION ALL ".join(f"SELECT m.\"{KEY}\", '{c}' AS column_name FROM registrations m JOIN delta d ON d.\"{KEY}\" = m.\"{KEY}\" WHERE m.\"{c}\" IS NOT NULL AND d.\"{c}\" IS NULL" for c in COLUMNS if c != KEY)}"""

KEY_VIOLATIONS_SQL = f"""SELECT 'registrations' AS table_name, "{KEY}", count(*) AS n_rows FROM registrations
GROUP BY "{KEY}" HAVING "{KEY}" IS NULL OR count(*) > 1
UNION ALL
SELECT 'registration_staging' AS table_name, "{KEY}", count(*) AS n_rows FROM registration_staging
GROUP BY "{KEY}" HAVING "{KEY}" IS NULL OR count(*) > 1"""

STAGING_BATCH_SUMMARY_SQL = f"""WITH d AS (SELECT {STAGING_COLUMN_LIST}, count(*) AS copies FROM registration_staging GROUP BY ALL)
SELECT batch_id, CAST(sum(copies) AS BIGINT) AS n_rows, count(DISTINCT "{KEY}") AS n_keys,
  CAST(sum(copies) - count(*) AS BIGINT) AS n_repeated,
  CAST(coalesce(sum(copies) FILTER (WHERE "lastModificationTime" IS NULL), 0) AS BIGINT) AS n_null_versions,
  min("lastModificationTime") AS min_version, max("lastModificationTime") AS max_version
FROM d GROUP BY batch_id"""

_CURSOR_OF_JOB = "(SELECT last_crawl_time FROM crawl_cursors WHERE job_name = 'registry_crawl' LIMIT 1)"

INCREMENTAL_FILTER_SQL = f"""SELECT {STAGING_COLUMN_LIST} FROM registration_staging
WHERE "lastModificationTime" IS NOT NULL
  AND ({_CURSOR_OF_JOB} IS NULL OR "lastModificationTime" > {_CURSOR_OF_JOB} - INTERVAL 24 HOUR)"""

INCREMENTAL_UPSERT_SQL = f"""WITH inc AS ({INCREMENTAL_FILTER_SQL}),
delta AS ({newest_sql(f'"{KEY}"', "inc", RECORD_COLUMN_LIST)})
SELECT {RECORD_COLUMN_LIST} FROM registrations m WHERE NOT EXISTS (SELECT 1 FROM delta d WHERE d."{KEY}" = m."{KEY}")
UNION ALL SELECT {RECORD_COLUMN_LIST} FROM delta"""




def _typed_flat() -> str:
    cols = []
    for c in COLUMNS:
        if c in INT_COLUMNS:
            cols.append(f'{_int(f"{chr(34)}{c}{chr(34)}")} AS "{c}"')
        elif c in TIME_COLUMNS:
            cols.append(f'{_iso(f"{chr(34)}{c}{chr(34)}")} AS "{c}"')
        else:
            cols.append(f'"{c}"')
    return ", ".join(cols)


INITIAL_FULL_LOAD_SQL = f"""WITH {PAGES_CTE}, {FLAT_CTE},
typed AS (SELECT {_typed_flat()} FROM flat WHERE reason IS NULL AND run_id IN (SELECT run_id FROM crawl_runs))
{newest_sql(f'"{KEY}"', "typed", RECORD_COLUMN_LIST)}"""

END_TO_END_REFRESH_SQL = f"""WITH {PAGES_CTE}, {FLAT_CTE}, {_RUN_CURSORS},
kept AS (SELECT f.* FROM flat f JOIN run_cursor cur ON cur.run_id = f.run_id
         WHERE f.reason IS NULL AND (cur.cursor IS NULL OR {_iso('f."lastModificationTime"')} > cur.cursor - INTERVAL 24 HOUR)),
typed AS (SELECT {_typed_flat()} FROM kept),
delta AS ({newest_sql(f'"{KEY}"', "typed", RECORD_COLUMN_LIST)})
SELECT {RECORD_COLUMN_LIST} FROM registrations m WHERE NOT EXISTS (SELECT 1 FROM delta d WHERE d."{KEY}" = m."{KEY}")
UNION ALL SELECT {RECORD_COLUMN_LIST} FROM delta"""

_DUCK_TYPE = ("CASE data_type WHEN 'INTEGER' THEN 'int' WHEN 'BIGINT' THEN 'bigint' WHEN 'VARCHAR' THEN 'string' "
              "WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp' ELSE lower(data_type) END")

CREATE_TABLES_SQL = f"""SELECT 'registrations' AS table_name, CAST(ordinal_position AS INTEGER) AS position, column_name,
  {_DUCK_TYPE} AS data_type
FROM information_schema.columns WHERE table_name = 'registrations' AND column_name <> 'batch_id'
UNION ALL
SELECT 'registration_staging', CAST(ordinal_position AS INTEGER), column_name, {_DUCK_TYPE}
FROM information_schema.columns WHERE table_name = 'registration_staging'"""


DOWNTIME_ALERTS_SQL = """WITH times AS (SELECT DISTINCT msg_ts FROM topic_messages WHERE topic = 'all_data'),
spans AS (SELECT lag(msg_ts) OVER (ORDER BY msg_ts) AS silent_from, msg_ts AS silent_to FROM times)
SELECT silent_from, silent_to, (epoch_us(silent_to) - epoch_us(silent_from)) / 1e6 AS silent_seconds
FROM spans WHERE epoch_us(silent_to) - epoch_us(silent_from) > 3600000000"""

WITHDRAWAL_ALERTS_SQL = f"""WITH {_MSG_CTE},
letters AS (
  SELECT {_wire('rec', KEY)} AS k, msg_offset, pos, {_wire('rec', 'tenThuoc')} AS name, {_wire('rec', 'thongTinRutSoDangKy')} AS letter,
    {_iso(_wire('rec', 'lastModificationTime'))} AS version
  FROM elements WHERE {_wire('rec', KEY)} IS NOT NULL AND {_wire('rec', 'thongTinRutSoDangKy')} <> ''),
firsts AS (SELECT *, row_number() OVER (PARTITION BY k ORDER BY msg_offset, pos) AS rn FROM letters)
SELECT k AS "{KEY}", msg_offset, pos, name AS "tenThuoc", letter AS "thongTinRutSoDangKy", version AS "lastModificationTime"
FROM firsts WHERE rn = 1 AND k NOT IN (SELECT "{KEY}" FROM registrations WHERE "thongTinRutSoDangKy" <> '')"""


SOURCE_RECONCILIATION_SQL = f"""WITH {PAGES_CTE},
pend AS (
  SELECT e.run_id FROM expected e
  WHERE NOT EXISTS (SELECT 1 FROM good_data g WHERE g.run_id = e.run_id AND g.page_offset = e.page_offset)
  UNION ALL SELECT r.run_id FROM crawl_runs r WHERE r.run_id NOT IN (SELECT run_id FROM counts)
),
latest AS (SELECT run_id FROM crawl_runs WHERE state = 'success' AND run_id NOT IN (SELECT run_id FROM pend)
           ORDER BY started_at DESC, run_id DESC LIMIT 1),
source AS (SELECT {_leaf('item', KEY)} AS k, max({_iso(_leaf('item', 'lastModificationTime'))}) AS version
           FROM unwrapped WHERE run_id IN (SELECT run_id FROM latest) AND {_leaf('item', KEY)} IS NOT NULL GROUP BY 1),
ours AS (SELECT "{KEY}" AS k, "lastModificationTime" AS version FROM registrations WHERE EXISTS (SELECT 1 FROM latest))
SELECT coalesce(s.k, m.k) AS "{KEY}", s.version AS source_version, m.version AS main_version,
  CASE WHEN s.k IS NULL THEN 'not_in_source' WHEN m.k IS NULL THEN 'not_in_main'
       WHEN s.version IS NULL OR m.version IS NULL THEN 'unknown'
       WHEN m.version < s.version THEN 'behind' WHEN m.version > s.version THEN 'ahead' ELSE 'current' END AS status
FROM source s FULL OUTER JOIN ours m ON s.k = m.k"""

REGISTRATION_DASHBOARD_SQL = """WITH judged AS (
  SELECT *, CASE WHEN "thongTinRutSoDangKy" <> '' THEN 'w' WHEN "ngayHetHanSoDangKy" IS NULL THEN 'u'
                 WHEN "ngayHetHanSoDangKy" < TIMESTAMPTZ '2025-07-20 00:00:00+00' THEN 'e' ELSE 'v' END AS state
  FROM registrations),
cells AS (
  SELECT 'all' AS dimension, NULL AS value, state FROM judged
  UNION ALL SELECT 'country', nullif(nfc_normalize(lower(trim(nfc_normalize("nuocSanXuat")))), ''), state FROM judged
  UNION ALL SELECT 'form', nullif(nfc_normalize(lower(trim(nfc_normalize("dangBaoChe")))), ''), state FROM judged
  UNION ALL SELECT 'class', CAST("phanLoaiThuocEnum" AS VARCHAR), state FROM judged
  UNION ALL SELECT 'issue_year', CAST(year("ngayCapSoDangKy") AS VARCHAR), state FROM judged)
SELECT dimension, value, count(*) AS n_registrations, count(*) FILTER (WHERE state = 'w') AS n_withdrawn,
  count(*) FILTER (WHERE state = 'e') AS n_expired, count(*) FILTER (WHERE state = 'v') AS n_valid,
  count(*) FILTER (WHERE state = 'u') AS n_undated
FROM cells GROUP BY dimension, value"""


COMPANY_DIRECTORY_SQL = """WITH mentions AS (
  SELECT "congTyDangKyId" AS company_id, "tenCongTyDangKy" AS name, "diaChiDangKy" AS address, "nuocDangKy" AS country,
    "lastModificationTime" AS version, 1 AS registrant FROM registrations
  UNION ALL SELECT "congTySanXuatId", "tenCongTySanXuat", "diaChiSanXuat", "nuocSanXuat", "lastModificationTime", 0 FROM registrations),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY company_id ORDER BY version DESC NULLS LAST, name NULLS LAST, address NULLS LAST, country NULLS LAST) AS rn,
    dense_rank() OVER (PARTITION BY company_id ORDER BY name, address, country) AS version_number
  FROM mentions WHERE company_id IS NOT NULL)
SELECT company_id, any_value(name) FILTER (WHERE rn = 1) AS name, any_value(address) FILTER (WHERE rn = 1) AS address,
  any_value(country) FILTER (WHERE rn = 1) AS country, CAST(sum(registrant) AS BIGINT) AS n_registrant,
  CAST(count(*) - sum(registrant) AS BIGINT) AS n_manufacturer, max(version_number) AS n_versions
FROM ranked GROUP BY company_id"""


def by_query() -> dict[str, str]:
    """Reference SQL keyed by query name."""
    out = {}
    for name, value in globals().items():
        if name.endswith("_SQL") and isinstance(value, str):
            out[name[: -len("_SQL")].lower()] = value
    return out
