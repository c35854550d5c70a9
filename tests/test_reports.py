"""Reports on main and on the portal's items, against rows written out by hand.  All rows are made up for the test."""

import datetime as dt
import json
import random

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tidemark.operators.dashboard import dashboard
from tidemark.operators.drift import KNOWN_FIELDS, field_drift
from tidemark.operators.history import version_spans
from tidemark.operators.reconcile import reconcile
from tidemark.plans import landed_jobs as jobs
from tidemark.records import COLUMNS, KEY, NESTED_OBJECTS, VERSION, item_schema, record_schema


def at(day):
    return dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(days=day)


def micros(name):
    return ((F.unix_micros(name) - int(at(0).timestamp()) * 1_000_000) / 86_400_000_000).alias(name)


def test_versions_become_spans_without_gaps(spark):
    rows = [("a", 0.5, 1), ("a", 0.25, 2), ("a", 40.0, 3), ("a", 0.5, 9), ("a", 0.5, None), ("a", None, 4), ("A", 3.0, 5), ("b", None, 6), ("a", 2.0, 7)]
    made = [(k, None if d is None else at(d), n, "x") for k, d, n in rows]
    for order in range(2):
        random.Random(order).shuffle(made)
        table = spark.createDataFrame(made + made[:4], f"{KEY} string, {VERSION} timestamp, n int, extra string").repartition(3)
        got = version_spans(table)
        assert got.columns == [KEY, VERSION, "n", "extra", "valid_to"]
        assert sorted(map(tuple, got.select(KEY, micros(VERSION), "n", micros("valid_to")).collect()), key=str) == [
            ("A", 3.0, 5, None), ("a", 0.25, 2, 0.5), ("a", 0.5, 9, 2.0), ("a", 2.0, 7, 40.0), ("a", 40.0, 3, None)]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_history_holds_every_version_once(spark, folder):
    got = jobs.registration_history(spark, data_dir(folder)).cache()
    tables = [spark.read.parquet(f"{data_dir(folder)}/{t}.parquet").select(*COLUMNS) for t in ("registrations", "registration_staging")]
    rows = tables[0].unionAll(tables[1]).where(F.col(VERSION).isNotNull())
    assert got.count() == rows.select(KEY, VERSION).distinct().count() == got.select(KEY, VERSION).distinct().count()
    assert got.select(*COLUMNS).exceptAll(rows).count() == 0
    ends = got.where("valid_to is not null").select(KEY, F.col("valid_to").alias(VERSION))
    first = got.groupBy(KEY).agg(F.min(VERSION).alias(VERSION))
    assert got.select(KEY, VERSION).exceptAll(first).exceptAll(ends).count() == 0
    assert got.where("valid_to is null").count() == first.count() and got.where(f"valid_to <= {VERSION}").count() == 0


def test_reconciliation_has_every_status(spark):
    stamp = {"old": "2025-01-02T00:00:00Z", "new": "2025-01-04T07:00:00+07:00", "bad": "N/A"}
    items = [("behind", "old"), ("behind", "new"), ("ahead", "old"), ("current", "new"), ("source only", "old"), ("no version", "bad"),
             ("none in main", "old"), (None, "old"), ("Behind", "bad")]
    names = item_schema().fieldNames()
    source = [(tuple({KEY: k, VERSION: stamp[v]}.get(n) for n in names),) for k, v in items] + [(None,)]
    unwrapped = spark.createDataFrame(source, f"item {item_schema().simpleString()}")
    main = spark.createDataFrame([("behind", at(2)), ("ahead", at(2)), ("current", at(3)), ("main only", at(1)), ("no version", at(1)), ("none in main", None)],
                                 f"{KEY} string, {VERSION} timestamp")
    got = {r[KEY]: (r.s, r.m, r.status) for r in reconcile(main, unwrapped).select(
        KEY, micros("source_version").alias("s"), micros("main_version").alias("m"), "status").collect()}
    assert got == {"behind": (3, 2, "behind"), "ahead": (1, 2, "ahead"), "current": (3, 3, "current"), "source only": (1, None, "not_in_main"),
                   "main only": (None, 1, "not_in_source"), "no version": (None, 1, "unknown"), "none in main": (1, None, "unknown"),
                   "Behind": (None, None, "not_in_main")}


def test_dashboard_unifies_spellings_and_adds_up(spark):
    def row(**values):
        return tuple(values.get(c) for c in COLUMNS)

    rows = [row(nuocSanXuat="Việt Nam", phanLoaiThuocEnum=1, ngayHetHanSoDangKy=at(5), ngayCapSoDangKy=at(-0.01)),
            row(nuocSanXuat=" VIỆT NAM ", thongTinRutSoDangKy="letter", ngayHetHanSoDangKy=at(99), ngayCapSoDangKy=at(0)),
            row(nuocSanXuat="Việt Nam", thongTinRutSoDangKy="", ngayHetHanSoDangKy=at(10)),
            row(nuocSanXuat="  ", dangBaoChe="Gel"), row(dangBaoChe="gel ", ngayHetHanSoDangKy=at(9.99))]
    got = {(r[0], r[1]): tuple(r[2:]) for r in dashboard(spark.createDataFrame(rows, record_schema()), at(10)).collect()}
    assert got == {
        ("all", None): (5, 1, 2, 1, 1),
        ("country", "việt nam"): (3, 1, 1, 1, 0), ("country", None): (2, 0, 1, 0, 1),
        ("form", "gel"): (2, 0, 1, 0, 1), ("form", None): (3, 1, 1, 1, 0),
        ("class", "1"): (1, 0, 1, 0, 0), ("class", None): (4, 1, 1, 1, 1),
        ("issue_year", "2024"): (1, 0, 1, 0, 0), ("issue_year", "2025"): (1, 1, 0, 0, 0), ("issue_year", None): (3, 0, 1, 1, 1),
    }


def test_field_drift(spark):
    good = {name: {} for name in NESTED_OBJECTS}
    for path, kind in KNOWN_FIELDS.items():
        into, _, name = path.rpartition(".")
        (good[into] if into else good)[name] = 7 if kind == "number" else "x"
    assert len(KNOWN_FIELDS) == 28
    changed = json.loads(json.dumps(good))
    changed |= {"id": "12", "extra": None, "SoDangKy": 1, "tenThuoc": None, "congTyDangKy": "text"}
    changed["congTySanXuat"] = {**good["congTySanXuat"], "nuocSanXuat": 4.5, "fax": []}
    del changed["soDangKy"]
    pages = [(1, [good, None, 3, "{}", [good]]), (1, [changed, good]), (2, [good]), (3, []), (4, [{}])]
    bodies = [(run, json.dumps({"result": {"totalCount": 9, "items": items}})) for run, items in pages]
    got = sorted(map(tuple, field_drift(spark.createDataFrame(bodies, "run_id long, body string")).collect()))
    lost = [f"congTyDangKy.{f}" for f in NESTED_OBJECTS["congTyDangKy"]] + ["soDangKy"]
    want = [(1, f, "missing", 1, 3) for f in lost] + [(1, f, "new", 1, 3) for f in ("extra", "SoDangKy", "congTySanXuat.fax")]
    want += [(1, f, "retyped", 1, 3) for f in ("id", "congTySanXuat.nuocSanXuat")] + [(4, f, "missing", 1, 1) for f in KNOWN_FIELDS]
    assert got == sorted(want)
