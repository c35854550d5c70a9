"""Ranked search against scores computed for every document, on small made-up texts."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from tidemark.llm import ranked_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
DOCS, QUERIES = "doc_id long, text string, score int, rank int", "item_id long, text string, doc_id int"


def rank_all(docs, queries, most):
    """Every query's ranking, from the score of every document."""
    counts = [(i, Counter(t.translate(LOWER) for t in TERM.findall(text or ""))) for i, text in docs]
    documents, words, holding = sum(bool(c) for _, c in counts), sum(c.total() for _, c in counts), Counter()
    for _, c in counts:
        holding.update(c.keys())
    wanted = {}
    for item, text in queries:
        if item is not None:
            wanted.setdefault(item, set()).update(t.translate(LOWER) for t in TERM.findall(text or ""))
    out = []
    for item, found in wanted.items():
        scores = []
        for i, c in counts:
            length = 50 + 50 * c.total() * documents // words
            score = sum(math.floor(1000 * math.log((2 * documents + 2) / (2 * holding[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 20 * length))
                        for t in found if t in c)
            if score > 0 and i is not None:
                scores.append((-score, i))
        out += [(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:most], 1)]
    return sorted(out)


@pytest.mark.parametrize("places", [40, 4_000_000])
def test_ranking_equals_scores_of_every_document(spark, monkeypatch, places):
    monkeypatch.setattr(ranked_search, "_PLACES", places)
    pick = random.Random(8)
    words = [f"w{i}" for i in range(60)] + ["Été", "漢字", "Don't"]
    text = lambda most: " ".join(pick.choice(words[: pick.randint(2, 63)]) for _ in range(pick.randint(0, most)))
    docs = [(i, text(40)) for i in range(500)] + [(600, None), (601, ""), (602, "w1 " * 20_000), (None, "w1 w2")]
    docs += [(700 + i, "w1 w2 w3") for i in range(90)] + [(5, "w40 w41"), (5, "w40 w41")]
    queries = [(i, text(30)) for i in range(20)] + [(30, "w1 W2"), (31, None), (32, "--"), (33, "unheard of"), (None, "w1"), (34, "w5"), (34, "w6")]
    got = ranked_search.search_documents(spark.createDataFrame([(*d, 1, 1) for d in docs], DOCS).repartition(3),
                                         spark.createDataFrame([(*q, 1) for q in queries], QUERIES), most=12)
    assert sorted(map(tuple, got.collect())) == rank_all(docs, queries, 12)


def test_several_passes_and_empty_tables(spark):
    docs, queries = [(1, "a b"), (2, "b c"), (3, "d")], [(1, "a c"), (2, "b"), (3, "c d")]
    table, asked = spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(queries, "item_id long, text string")
    assert sorted(map(tuple, ranked_search.search_documents(table, asked, most_chars=2).collect())) == rank_all(docs, queries, 50)
    assert ranked_search.search_documents(table.limit(0), asked).count() == 0
    assert ranked_search.search_documents(table, asked.limit(0)).count() == 0


def test_search_stops_before_the_end_of_its_lists():
    n = 20_000
    rare = np.arange(n) % 400 == 0
    size = 1 + rare
    term = np.concatenate([[0, 1] if r else [0] for r in rare])
    impact = np.where(term == 1, 1000, 10 + np.arange(len(term)) % 7)
    lists = ranked_search.ImpactLists(np.arange(n), np.concatenate([[0], np.cumsum(size)]), term, impact, 2)
    ranking = ranked_search.Ranking(20)
    assert lists.search(np.array([0, 1]), ranking) < n / 50
    assert ranking.scores.tolist() == sorted(np.bincount(np.repeat(np.arange(n), size), impact).astype(int), reverse=True)[:20]
    assert not lists.marked.any() and not lists.met.any() and not lists.wanted.any()
