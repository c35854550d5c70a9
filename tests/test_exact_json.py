"""Numbers keep their text, and only whole messages decode.  All texts are made up for the test."""

import pytest
from pyspark.sql import functions as F

from tidemark import workspace
from tidemark.functions.json_text import numbers_as_text
from tidemark.operators.items import active_items, reject_reason, write_split
from tidemark.operators.messages import decode_records
from tidemark.sources.portal import chosen_documents, item_texts, paged_scan, parse_items

MESSAGES = [
    ('[{"soDangKy": 1.10, "idThuoc": 1e3}, null]', [("1.10", "1e3"), None]),
    ('{"soDangKy": "a-1 \\" 2", "idThuoc": -12.0}', [('a-1 " 2', "-12.0")]),
    ("[]", []),
    ('[{"soDangKy": "a"}] xyz', None),
    ('[{"soDangKy": "a"}] [{"soDangKy": "b"}]', None),
    ('[{"soDangKy": "a"}], [{"soDangKy": "b"}]', None),
    ('{"soDangKy": "a"}, {"soDangKy": "b"}', None),
    ("[{'soDangKy': 'a'}]", None),
    ('[{"soDangKy": "a"}, 5]', None),
    ('[{"soDangKy": 01}]', None),
    ('[{"soDangKy": "a"', None),
    ("5", None), ("null", None), ("", None), ("not json", None), (None, None),
]


@pytest.mark.parametrize("text,expected", MESSAGES)
def test_message_decodes_whole_or_not_at_all(spark, text, expected):
    rows = spark.createDataFrame([(text,)], "value string").select(decode_records(F.col("value").cast("binary")).alias("r")).first()["r"]
    assert (rows and [r and (r["soDangKy"], r["idThuoc"]) for r in rows]) == expected


def test_items_keep_number_text(spark):
    body = '{"result": {"totalCount": 2, "items": [{"id": 12.0, "soDangKy": "x 1.50"}]}}'
    item = spark.createDataFrame([(body,)], "body string").select(parse_items(item_texts("body")).alias("items")).first()["items"][0]
    assert (item["id"], item["soDangKy"]) == ("12.0", "x 1.50")


def test_odd_elements_spoil_no_other_item_of_their_page(spark):
    body = '{"result": {"totalCount": 1, "items": [5, {"id": 1.0, "soDangKy": "k", "kichHoat": true}, null, "x", [{"id": 2}], {"id": 3, "kichHoat": "true"}]}}'
    rows = [(1, 1, 0, 10, 1, 200, body), (2, 1, 0, 100, 1, 200, body), (3, 1, 100, 100, 1, 200, '{"result": {"items": 7}}')]
    pages = spark.createDataFrame(rows, "page_id long, run_id long, page_offset long, page_size int, attempt int, http_status int, body string")
    chosen = paged_scan(pages)
    assert [(r.page_offset, r.body) for r in chosen.collect()] == [(0, body)]
    assert chosen_documents(pages.withColumn("body", F.when(F.col("page_size") == 100, F.replace("body", F.lit('nt": 1'), F.lit('nt": 9'))).otherwise(F.col("body")))).first()["total_count"] == 9
    found = chosen.select(F.explode(parse_items(item_texts("body"))).alias("item")).select(
        F.col("item").isNull().alias("none"), "item.id", reject_reason(F.col("item")).alias("reason")).collect()
    assert [(r.none, r.id) for r in found] == [(False, None), (False, "1.0"), (True, None), (False, None), (False, None), (False, "3")]
    assert {r.reason for r in found} == {"missing_object"}
    assert [(r.pos, r.soDangKy) for r in active_items(chosen).collect()] == [(1, "k")]


def test_valid_and_rejected_items_are_written_apart(spark):
    # Made-up items: the second lacks its nested objects.
    objects = '"congTyDangKy": {}, "thongTinDangKyThuoc": {}, "thongTinRutSoDangKy": {}, "thongTinThuocCoBan": {}'
    good = '{"soDangKy": "k", "lastModificationTime": "2025-07-18T09:30:00Z", "congTySanXuat": {"diaChiSanXuat": "a", "nuocSanXuat": "b"}, %s}' % objects
    rows = spark.createDataFrame([(1, 0, 0, [good]), (1, 0, 1, ['{"soDangKy": "r"}'])], "run_id long, page_offset long, pos int, texts array<string>")
    folder = workspace.new_folder(spark, "split")
    written = write_split(rows.select("run_id", "page_offset", "pos", parse_items("texts")[0].alias("item")), folder)
    assert sorted((r.pos, r.reason) for r in written.collect()) == [(0, None), (1, "missing_object")]
    for outcome, key in (("valid", "k"), ("rejected", "r")):
        assert [r.item.soDangKy for r in spark.read.parquet(f"{folder}/outcome={outcome}").collect()] == [key]


def test_very_long_strings(spark):
    got = spark.range(1).select(numbers_as_text(F.concat(F.lit('["'), F.repeat(F.lit('a1\\"'), 500_000), F.lit('", 7]'))).alias("t")).first()["t"]
    assert got.endswith('", "7"]') and len(got) == 2_000_009
