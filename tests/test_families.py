"""Families of renumbered registrations, against rows written out by hand and reference SQL."""

import datetime as dt

import pytest

from tests.compare import assert_same, duck
from tests.conftest import data_dir
from tidemark.operators.families import REGISTRATION_FAMILIES_SQL, registration_families
from tidemark.plans import landed_jobs as jobs

SCHEMA = "soDangKy string, soDangKyCu string, ngayCapSoDangKy timestamp, family_id int"


def found(spark, rows):
    made = [(k, old, None if day is None else dt.datetime(2025, 1, day), 0) for k, old, day in rows]
    return {r[0]: tuple(r)[1:] for r in registration_families(spark.createDataFrame(made, SCHEMA)).collect()}


def test_numbers_linked_in_any_way_form_a_family(spark):
    # Made up for the test: a chain, two numbers with a former one that is not listed, a circle, and lone numbers.
    chain = [(f"c{i:02}", f"c{i - 1:02}" if i else None, None) for i in range(20)]
    rows = [*chain, ("m", "gone", 3), ("n", "gone", 2), ("x", "y", 1), ("y", "x", 1), ("z", "z", None), ("Z", "", None), ("z ", None, 4), (None, "m", 9)]
    want = {k: ("c00", 20, "c19") for k, _, _ in chain}
    want |= {"m": ("gone", 2, "m"), "n": ("gone", 2, "m"), "x": ("x", 2, "y"), "y": ("x", 2, "y")}
    want |= {k: (k, 1, k) for k in ("z", "Z", "z ")}
    assert found(spark, rows) == want == found(spark, rows[::-1])


def test_repeated_numbers_count_once_and_no_rows_give_none(spark):
    assert found(spark, [("a", "b", 1), ("a", "c", 5), ("c", None, 4)]) == {"a": ("a", 2, "a"), "c": ("a", 2, "a")}
    assert found(spark, []) == {}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_families_match_reference_sql(spark, folder):
    assert_same(jobs.family_report(spark, data_dir(folder)), duck(data_dir(folder)), REGISTRATION_FAMILIES_SQL, folder)
