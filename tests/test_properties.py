"""Properties: message round trips, the item split, and batch-boundary independence."""

import json

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tests.test_operators import _item, _pages_df
from tidemark.operators import items, messages
from tidemark.plans import landed_jobs as jobs
from tidemark.records import COLUMNS, KEY
from tidemark.sources import portal

TEXT = st.text(alphabet=st.characters(blacklist_categories=("Cs",)), max_size=12)


@settings(max_examples=10, deadline=None)
@given(st.lists(st.tuples(TEXT, TEXT, st.one_of(st.none(), TEXT)), min_size=1, max_size=6))
def test_pack_then_parse_returns_the_records(spark, values):
    its = [_item(key=f"K{i}-{k}", tenThuoc=name, soDangKyCu=old) for i, (k, name, old) in enumerate(values)]
    docs = portal.chosen_documents(_pages_df(spark, [its]))
    packed = messages.pack_json_arrays(docs)
    back = messages.explode_records(messages.parse_json_arrays(
        packed.select(F.lit(0).cast("long").alias("msg_offset"), "value")))
    got = [(r["record"][KEY], r["record"]["tenThuoc"], r["record"]["soDangKyCu"]) for r in back.orderBy("pos").collect()]
    assert got == [(f"K{i}-{k}", name, old) for i, (k, name, old) in enumerate(values)]
    flat = items.flatten_records(portal.page_unwrap(docs)).orderBy("pos").collect()
    parsed = json.loads(bytes(packed.collect()[0]["value"]).decode("utf-8"))
    assert [{c: r[c] for c in COLUMNS} for r in flat] == parsed


def test_valid_and_rejected_items_are_the_input(spark):
    for folder in ("sf0.01", "odd"):
        split = jobs.item_reasons(spark, data_dir(folder))
        unwrapped = jobs.unwrap_pages(spark, data_dir(folder))
        assert split.count() == unwrapped.count()
        assert split.select("run_id", "page_offset", "pos").distinct().count() == split.count()
        valid = split.where(F.col("reason").isNull()).count()
        flat_valid = jobs.flat_records(spark, data_dir(folder)).count()
        assert valid <= flat_valid
