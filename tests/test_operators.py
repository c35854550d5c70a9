"""Operators on small hand-made tables: message decoding, items, newest per key and merges."""

import datetime as dt
import json
from pyspark.sql import functions as F

from tidemark.operators import items, keyed, messages
from tidemark.records import COLUMNS, record_schema
from tidemark.sources import portal

UTC = dt.timezone.utc


def test_parse_json_arrays_cases(spark):
    # made up for the test: messages that are empty, NULL, not JSON, truncated or mixed
    rows = [
        (1, b"[]"), (2, None), (3, b"not json"), (4, b'[{"soDangKy":"a"'), (5, b'[{"soDangKy":"a"},5]'),
        (6, b'{"soDangKy":"a"}'), (7, b"[null]"), (8, b'[{"SoDangKy":"a"}]'), (9, b'[{"soDangKy":7,"x":1}]'),
        (10, b'[{"soDangKy":"a","lastModificationTime":"bad"},{"soDangKy":"b"}]'),
        (11, b'[{"soDangKy":"a","lastModificationTime":"2025-07-18T09:30:00.1234567+07:00"}]'),
    ]
    df = spark.createDataFrame(rows, "msg_offset long, value binary")
    parsed = {r["msg_offset"]: (r["n_records"], r["n_null"]) for r in messages.parse_json_arrays(df).collect()}
    assert parsed == {1: (0, 0), 2: (None, None), 3: (None, None), 4: (None, None), 5: (None, None),
                      6: (1, 0), 7: (1, 1), 8: (1, 0), 9: (1, 0), 10: (2, 0), 11: (1, 0)}
    ex = messages.expand_struct(messages.explode_records(messages.parse_json_arrays(df)))
    got = {(r["msg_offset"], r["pos"]): (r["soDangKy"], r["t"]) for r in
           ex.select("msg_offset", "pos", "soDangKy", F.unix_micros("lastModificationTime").alias("t")).collect()}
    want_t = int((dt.datetime(2025, 7, 18, 2, 30, 0, 123456, tzinfo=UTC) - dt.datetime(1970, 1, 1, tzinfo=UTC))
                 / dt.timedelta(microseconds=1))
    assert got == {(6, 0): ("a", None), (7, 0): (None, None), (8, 0): (None, None), (9, 0): ("7", None),
                   (10, 0): ("a", None), (10, 1): ("b", None), (11, 0): ("a", want_t)}


def _item(key="VN-1", version="2025-07-18T00:00:00Z", **over):
    it = {
        "id": 1, "phanLoaiThuocEnum": "2", "congTyDangKyId": 3, "congTySanXuatId": 4, "soDangKy": key,
        "soDangKyCu": None, "tenThuoc": "Thuốc", "kichHoat": True, "creationTime": "2020-01-01",
        "lastModificationTime": version,
        "congTyDangKy": {"tenCongTyDangKy": "A", "diaChiDangKy": "B", "nuocDangKy": "C"},
        "congTySanXuat": {"tenCongTySanXuat": "D", "diaChiSanXuat": "1 Rd", "nuocSanXuat": "India"},
        "thongTinDangKyThuoc": {"dotCap": "1", "ngayCapSoDangKy": "2020-01-01", "ngayHetHanSoDangKy": None,
                                "ngayGiaHanSoDangKy": None, "soQuyetDinh": "9/Q"},
        "thongTinRutSoDangKy": {"urlCongVanRutSoDangKy": None},
        "thongTinThuocCoBan": {"dangBaoChe": "x", "dongGoi": "y", "hamLuong": "z", "hoatChatChinh": "w",
                               "tieuChuan": "v", "tieuChuanId": "6", "tuoiTho": "36"},
    }
    it.update(over)
    return it


def _pages_df(spark, page_items, total=None):
    """Landed pages made up for the test: a count probe and one data page per list of items."""
    total = sum(len(p) for p in page_items) if total is None else total
    rows = [(0, 1, 0, 10, 1, 200, json.dumps({"result": {"totalCount": total, "items": []}}))]
    for i, its in enumerate(page_items):
        rows.append((i + 1, 1, i * 100, 100, 1, 200, json.dumps({"result": {"totalCount": total, "items": its}})))
    return spark.createDataFrame(rows, "page_id long, run_id long, page_offset long, page_size int, attempt int, "
                                       "http_status int, body string")


def test_split_invalid_reasons(spark):
    its = [_item(), None, _item(congTySanXuat=None), _item(thongTinRutSoDangKy=None),
           _item(congTySanXuat={"diaChiSanXuat": None, "nuocSanXuat": "X"}), _item(version="July 18, 2025"),
           _item(version=None), _item(key=None), _item(key="")]
    its[3].pop("thongTinRutSoDangKy")
    unwrapped = portal.page_unwrap(portal.chosen_documents(_pages_df(spark, [its])))
    got = [r["reason"] for r in items.split_invalid(unwrapped).orderBy("pos").collect()]
    assert got == [None, "missing_object", "missing_object", "missing_object", "null_address", "bad_version",
                   "bad_version", "null_key", None]


def test_page_with_no_valid_items_packs_empty_array(spark):
    docs = portal.chosen_documents(_pages_df(spark, [[None, _item(key=None)], [_item()], []], total=150))
    packed = {r["page_offset"]: json.loads(bytes(r["value"])) for r in messages.pack_json_arrays(docs).collect()}
    assert packed[0] == [] and packed[200] == [] and len(packed[100]) == 1
    rec = packed[100][0]
    assert list(rec) == COLUMNS and rec["soDangKyCu"] is None and rec["fullAddress"] == "1 Rd, India"
    assert rec["idThuoc"] == "1" and rec["tenThuoc"] == "Thuốc"


def test_expected_offsets(spark):
    counts = spark.createDataFrame([(1, 0), (2, 100), (3, 250), (4, -100)], "run_id long, total_count long")
    got = {}
    for r in portal.expected_offsets(counts).collect():
        got.setdefault(r["run_id"], []).append(r["page_offset"])
    assert got == {1: [0], 2: [0, 100], 3: [0, 100, 200, 300]}


def _rec(key, version, payload):
    vals = {c: None for c in COLUMNS}
    vals.update({"soDangKy": key, "lastModificationTime": version, "tenThuoc": payload})
    return tuple(vals[c] for c in COLUMNS)


def _t(h):
    return None if h is None else dt.datetime(2025, 7, 1, h, tzinfo=UTC)


def _main_rows(df):
    return sorted((r["soDangKy"], r["tenThuoc"]) for r in df.collect())


def test_newest_is_independent_of_row_order(spark):
    schema = record_schema()
    rows = [_rec("k", _t(2), "a"), _rec("k", _t(2), "b"), _rec("k", _t(1), "c")]
    one = keyed.latest_per_key(spark.createDataFrame(rows, schema)).collect()
    two = keyed.latest_per_key(spark.createDataFrame(rows[::-1], schema).repartition(3)).collect()
    assert one == two


def test_expected_offsets_of_a_large_run(spark):
    counts = spark.createDataFrame([(1, 1_000_050), (2, 409_500)], "run_id long, total_count long")
    got = portal.expected_offsets(counts).groupBy("run_id").agg(
        F.count("*").alias("n"), F.min("page_offset").alias("lo"), F.max("page_offset").alias("hi"),
        F.countDistinct("page_offset").alias("d")).orderBy("run_id").collect()
    assert [tuple(r) for r in got] == [(1, 10_002, 0, 1_000_100, 10_002), (2, 4_096, 0, 409_500, 4_096)]


def test_batch_summary_tells_near_repeats_apart(spark):
    from tidemark.operators.quality import staging_batch_summary
    from tidemark.records import staging_schema
    t = dt.datetime(2025, 7, 1, 1, 0, 0, 1, tzinfo=UTC)
    base = _rec("k", t, "x")
    micro = _rec("k", t + dt.timedelta(microseconds=1), "x")
    empty = _rec("k", t, "")
    rows = [base + (1,), base + (1,), micro + (1,), empty + (1,), _rec("k", t, None) + (1,), _rec("k", None, "x") + (1,)]
    got = staging_batch_summary(spark.createDataFrame(rows, staging_schema())).collect()[0]
    assert (got["n_rows"], got["n_keys"], got["n_repeated"], got["n_null_versions"]) == (6, 1, 1, 1)
