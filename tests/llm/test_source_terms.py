"""The source divergence audit against brute force, on small made-up documents."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from tidemark.llm import source_terms

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def audit(rows, least, top):
    """The same report from plain counts in whole numbers."""
    counts, documents = {}, {}
    for lang, source, text in rows:
        words = [t.translate(LOWER) for t in TERM.findall(text or "")]
        counts.setdefault((lang or "", source or ""), Counter()).update(words)
        documents.setdefault(lang or "", Counter()).update(set(words))

    def apart(p, q):
        return (p - q) ** 2 // (p + q)

    out = []
    for lang, found in documents.items():
        kept = [t for t, n in found.items() if n >= least]
        here = {s: c for (at, s), c in counts.items() if at == lang}

        def shares(c, kept=kept):
            total = sum(c[t] for t in kept) + 2 * len(kept)
            return {t: 1 + 10**9 * (c[t] + 2) // total for t in kept}

        share, general = {s: shares(c) for s, c in here.items()}, shares(sum(here.values(), Counter()))
        for source, p in share.items():
            pairs = sorted((-sum(apart(p[t], q[t]) for t in kept), other.encode()) for other, q in share.items() if other != source)
            marks = sorted((-apart(p[t], general[t]), t.encode()) for t in kept if here[source][t] and p[t] > general[t])[:top]
            for part, ranked in (("pair", pairs), ("term", marks)):
                out += [(lang, source, part, item.decode(), -v, rank) for rank, (v, item) in enumerate(ranked, 1)]
    return sorted(out)


@pytest.mark.parametrize("block", [30, 1_000_000])
def test_audit_equals_brute_force(spark, monkeypatch, block):
    pick = random.Random(4)
    words = [f"{a}{b}" for a in "abXYzé漢" for b in "pqrsİ"] + ["It's", "a1b"]
    rows = [(pick.choice(["en", "de", None]), pick.choice(["a", "b", "ü", "", None]),
             " ".join(pick.choice(words[: pick.randint(3, 37)]) for _ in range(pick.randint(0, 30)))) for _ in range(400)]
    rows += [("en", "only numbers", "12 34"), ("xx", "a", "rare"), ("xx", "b", None), ("en", "a", "xp " * 5000), rows[0], rows[0]]
    monkeypatch.setattr(source_terms.term_frequencies, "__defaults__", (block,))
    docs = spark.createDataFrame([(*r, 1, "p") for r in rows], "lang string, source string, text string, id int, item string").repartition(3)
    got = source_terms.audit_sources(docs, least=4, top=5)
    assert got.columns == ["lang", "source", "part", "item", "value", "rank"]
    assert sorted(map(tuple, got.collect())) == audit(rows, 4, 5)


def test_audit_of_an_empty_table(spark):
    assert source_terms.audit_sources(spark.createDataFrame([], "text string, lang string, source string")).count() == 0


def test_shares_are_exact_for_very_large_counts():
    count, total = np.array([0, 12_345_678_901_234, 9_000_000_000_000_000]), 9_100_000_000_000_000
    assert source_terms._share(count, np.int64(total)).tolist() == [1 + 10**9 * (int(c) + 2) // total for c in count]
