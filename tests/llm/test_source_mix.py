"""Mixing sources, on small made-up documents."""

import pytest
from pyspark.sql import functions as F

from tidemark.llm.source_mix import mix_sources, source_targets

COLUMNS = "doc_id long, text string, source string, size int, target string, rank int"


def made_up(spark, rows):
    return spark.createDataFrame([(i, t, s, 1, "x", 2) for i, t, s in rows], COLUMNS)


def reshared(sizes, weights, share, most):
    """Targets by the plain rule: share by weight, stop at the most each can take, reshare the excess."""
    left, open_, out = share * sum(sizes), dict(enumerate(sizes)), {}
    while open_:
        unit = left / sum(weights[i % len(weights)] for i in open_)
        full = {i for i, s in open_.items() if weights[i % len(weights)] * unit > most * s}
        if not full:
            return [out.get(i, weights[i % len(weights)] * unit) for i in range(len(sizes))]
        for i in full:
            out[i] = most * open_.pop(i)
            left -= out[i]
    return [out[i] for i in range(len(sizes))]


@pytest.mark.parametrize("sizes", [[10, 10, 10], [1000, 10, 500, 3, 80, 80, 2], [5], [0, 7], [100, 1, 1, 1]])
def test_targets_stop_at_what_a_source_can_give(spark, sizes):
    rows = spark.createDataFrame([(f"0{i:03}", s) for i, s in enumerate(sizes)], "source_key string, source_size long")
    got = [r.target for r in source_targets(rows, (5, 2, 1), 1.5, 2).orderBy("source_key").collect()]
    assert got == pytest.approx(reshared(sizes, (5, 2, 1), 1.5, 2))


def test_sources_meet_their_targets(spark):
    rows = [(i, "word " * (1 + i * i % 97 + (4000 if i == 7 else 0)), f"s{i % 2 if i % 3 else 9}") for i in range(900)]
    rows += [(1000 + i, " same\tlength here", None) for i in range(3000)]
    docs = made_up(spark, rows)
    got = mix_sources(docs)
    assert sorted(r.doc_id for r in got.select("doc_id").collect()) == sorted(i for i, _, _ in rows)
    sizes = {i: len(t.split()) for i, t, _ in rows}
    assert all(r["size"] == sizes[r.doc_id] and r.taken == r.copies * r["size"] and 0 <= r.copies <= 2 for r in got.collect())
    for r in got.groupBy("source_size", "target").agg(F.sum("taken").alias("taken"), F.sum("size").alias("size")).collect():
        assert r["size"] == r.source_size and abs(r.taken - r.target) <= 3
    assert sorted(got.collect()) == sorted(mix_sources(docs.repartition(5)).collect())


def test_large_groups_of_equal_length_are_ranked_in_parts(spark, monkeypatch):
    monkeypatch.setattr("tidemark.llm.source_mix._PART", 50)
    rows = [(i, "three short words", "a") for i in range(1000)] + [(1000 + i, "two words", "b") for i in range(400)]
    per_source = mix_sources(made_up(spark, rows)).groupBy("target").agg(F.sum("taken").alias("taken"), F.count("*").alias("n")).collect()
    assert sum(r.n for r in per_source) == 1400 and all(abs(r.taken - r.target) <= 1.5 for r in per_source)


def test_odd_rows(spark):
    assert mix_sources(made_up(spark, [])).count() == 0
    rows = [(None, "a b", None), (1, None, None), (1, None, None), (2, "", ""), (3, " \n\x0b", ""), (4, "x y \x00", "漢")]
    got = mix_sources(made_up(spark, rows)).collect()
    assert sorted(r["size"] for r in got) == [0, 0, 0, 0, 2, 2] and len(got) == 6
    assert all(r.taken <= 2 * r["size"] for r in got)
