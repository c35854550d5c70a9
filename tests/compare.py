"""Comparing a Spark result with reference SQL run in DuckDB, as multisets of rows.

Timestamps are compared as epoch microseconds (instants near year 1 cannot become Python
datetimes), binary values that hold JSON are compared as parsed JSON.
"""

from __future__ import annotations

import json
import os
from collections import Counter

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

TABLES = ["portal_pages", "crawl_runs", "crawl_cursors", "topic_messages", "registration_staging", "registrations",
          "crawl_history", "publish_log", "drain_log"]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(tables_dir, t)}.parquet')")
    return con


def _norm_value(v):
    if isinstance(v, (bytes, bytearray, memoryview)):
        b = bytes(v)
        try:
            return ("json", json.dumps(json.loads(b.decode("utf-8")), sort_keys=True, ensure_ascii=False))
        except (ValueError, UnicodeDecodeError):
            return ("bytes", b.hex())
    return v


def spark_rows(df: DataFrame) -> list[tuple]:
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (T.TimestampType, T.TimestampNTZType)):
            cols.append(F.unix_micros(F.col(f.name).cast("timestamp")).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return [tuple(_norm_value(v) for v in r) for r in df.select(*cols).collect()]


def duck_rows(con: duckdb.DuckDBPyConnection, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.sql(sql)
    names, types = rel.columns, [str(t) for t in rel.types]
    sel = []
    for n, t in zip(names, types):
        q = f'"{n}"'
        sel.append(f"epoch_us({q}) AS {q}" if t.startswith("TIMESTAMP") else q)
    rows = con.sql(f"SELECT {', '.join(sel)} FROM ({sql})").fetchall()
    return names, [tuple(_norm_value(v) for v in r) for r in rows]


def assert_same(df: DataFrame, con: duckdb.DuckDBPyConnection, sql: str, label: str = "") -> None:
    names, expected = duck_rows(con, sql)
    assert [n.lower() for n in df.columns] == [n.lower() for n in names], (label, df.columns, names)
    got = spark_rows(df)
    ce, cg = Counter(expected), Counter(got)
    missing, extra = ce - cg, cg - ce
    assert not missing and not extra, (
        f"{label}: {len(got)} rows vs {len(expected)} expected; "
        f"missing {list(missing.items())[:3]}; extra {list(extra.items())[:3]}"
    )
