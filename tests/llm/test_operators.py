"""The corpus operators against brute force, round trips and held-out accuracy, on small made-up rows."""

import os
import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tidemark import workspace
from tidemark.llm import decontaminate, jaccard_join, language_id, licences, packing, quality, token_counts, token_files, url_rules, vector_join

BYTES, WORDS = (os.path.join(os.environ["TOKENIZER_DIR"], f) for f in ("byte_bpe_50k.json", "word_bpe_49k.json"))
ODD = [None, "", " ", "\n\n", "it's  we'll 'S\t12 a\u0130b <|endoftext|> x", "\u6f22\u5b57 \x00 a", "don't " * 3000, "don't " * 3000]
DOCS = "doc_id long, text string, score double, row string, size int"


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, 1.0, "r", 2) for i, t in enumerate(ODD)]
    return spark.createDataFrame([*rows, rows[4], (None, "no id", None, None, None)], DOCS)


def ids(path, text):
    return Tokenizer.from_file(path).encode(text or "", add_special_tokens=False).ids


def test_token_counts_equal_the_library(docs):
    for r, text in zip(token_counts.count_tokens(docs, BYTES).collect(), docs.toPandas()["text"]):
        assert (r.n_tokens, r.n_bytes) == (len(ids(BYTES, text)), len((text or "").encode()))


def test_frequent_pieces_are_counted_over_all_documents(spark):
    rows = spark.range(6000).selectExpr("if(id < 3000, 'early', 'late late late') AS text").coalesce(1)
    table = token_counts.frequent_pieces(rows, BYTES, keep=1)
    keys, tokens = token_counts.encoder(BYTES).lengths(["early", " late"])
    assert table.get(keys).tolist() == [-1, tokens[1]]


def test_token_files_round_trip(spark, docs):
    path = workspace.new_folder(spark, "tokens")
    token_files.write_token_files(docs, BYTES, path, end_id=2, segment_tokens=50)
    rows = sorted(token_files.read_token_files(spark, path).collect(), key=lambda r: r.start)
    got = sorted(np.frombuffer(r.ids, "<u4").tolist() for r in rows)
    assert got == sorted([*ids(BYTES, t), 2] for t in docs.toPandas()["text"])
    assert [r.start for r in rows] == np.cumsum([0, *(len(r.ids) // 4 for r in rows)])[:-1].tolist()
    values = np.array([random.Random(1).choice([3, 300, 70_000, 2**31]) + i for i in range(2000)], np.uint32)
    codes = token_files.Codes(token_files.pack_codes(values))
    assert codes.all().tolist() == values.tolist() == [codes[i] for i in range(len(codes))]


def test_packing_places_every_token_once(docs):
    rows = packing.pack_documents(docs, WORDS, size=64, bytes_per_task=20_000).toPandas()
    whole = rows.sort_values(["doc_id", "piece"]).dropna(subset="doc_id").groupby("doc_id")["ids"].sum()
    for i, text in enumerate(ODD):
        times = 2 if i == 4 else 1  # this row is there twice, so its pieces are too
        assert sorted(np.frombuffer(whole[i], "<u4").tolist()) == sorted([*ids(WORDS, text), 0] * times)
        if times == 1:
            assert np.frombuffer(whole[i], "<u4").tolist() == [*ids(WORDS, text), 0]
    for _, one in rows.groupby("sequence_id"):
        one = one.sort_values("offset")
        assert one["offset"].tolist() == (one["length"].cumsum() - one["length"]).tolist() and one["length"].sum() <= 64
    assert rows["length"].sum() == sum(len(ids(WORDS, t)) + 1 for t in docs.toPandas()["text"])


def test_packing_closes_the_fullest_open_sequence():
    bins = packing.OpenBins(10, most_open=2)
    assert [bins.place(n) for n in (6, 7, 8)] == [(0, 0), (1, 0), (2, 0)]  # the third closes number 1, the fuller one
    assert [bins.place(n) for n in (3, 2, 1)] == [(0, 6), (2, 8), (0, 9)]


def test_packing_an_empty_table(docs):
    assert packing.pack_documents(docs.limit(0), WORDS).count() == 0


def test_similar_groups_link_near_copies_only(spark, docs):
    words = [f"w{i}" for i in range(200)]
    near = [*words[:100], "changed", *words[101:]]
    rows = [(10, " ".join(words)), (11, " ".join(near).upper()), (12, " ".join(words[:150])), (13, "two words"), (14, "Two\twords"), (15, None)]
    more = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: r.component_id for r in jaccard_join.similar_groups(more).collect()}
    assert got == {10: 10, 11: 10, 12: 12, 13: 13, 14: 13, 15: 15}
    assert jaccard_join.similar_groups(docs).count() == docs.count()
    assert jaccard_join.similar_groups(docs.limit(0)).count() == 0


def test_only_long_texts_that_may_be_similar_are_paired():
    drawn = np.random.default_rng(5).integers(0, 1 << 62, 3000, dtype=np.uint64)
    sets = {1: drawn[:1500], 2: drawn[20:1520], 3: np.concatenate([drawn[:1000], drawn[2000:2500]])}
    sketches = {key: jaccard_join._sketch(one) for key, one in sets.items()}
    rows = [(int(shingle), key) for shingle in sorted(drawn[20:1000]) for key in sets]
    batch = pa.record_batch({
        "shingle": [shingle for shingle, _ in rows], "set": [key for _, key in rows], "size": pa.array([1500] * len(rows), pa.int32()),
        **{name: [int(sketches[key][i]) for _, key in rows] for i, name in enumerate(jaccard_join._SKETCH)},
        "component": [key for _, key in rows],
    })
    pairs = pa.Table.from_batches(jaccard_join._across(85)(iter([batch]))).to_pylist()
    assert {(pair["a"], pair["b"]) for pair in pairs} == {(1, 2)}
    assert sum(pair["times"] for pair in pairs) == 980


def test_frequent_shingles_are_counted_in_little_memory():
    rng = np.random.default_rng(0)
    texts = [" ".join(map(str, rng.integers(0, 10**6, 400))) + " passage that many of these texts share" * (i % 9 == 0) for i in range(4000)]
    rows = pa.record_batch({"doc_id": np.arange(len(texts)), "text": texts})
    wanted = np.unique(np.concatenate(jaccard_join.shingle_sets(texts, 5)), return_counts=True)
    tracemalloc.start()
    try:
        *_, last = (b for b in jaccard_join._sets(5, 80)(iter([rows])))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    found = [np.frombuffer(last.column(k)[0].as_py(), kind) for k, kind in (("first", np.uint64), ("times", np.int64))]
    often = wanted[1] >= jaccard_join.COMMON
    assert often.any() and all(np.array_equal(a, b[often]) for a, b in zip(found, wanted))
    assert peak < 5 * 8 * wanted[1].sum()  # bytes: five times the shingles themselves


def test_similar_groups_match_brute_force_around_the_bound(spark):
    rng = random.Random(5)
    texts = []
    for i in range(90):
        words = [f"w{k}" for k in range(150)]
        for place in rng.sample(range(150), rng.choice([0, 2, 4, 5, 6, 9])):
            words[place] = rng.choice(["x", f"e{i}"])
        texts.append(words[: rng.choice([150, 150, 140])])
    sets = [{tuple(t[k : k + 4]) for k in range(len(t) - 3)} for t in texts]
    group = list(range(len(sets)))
    for a, one in enumerate(sets):
        for b in range(a):
            if 100 * len(one & sets[b]) >= 85 * len(one | sets[b]):
                low, high = sorted([group[a], group[b]])
                group = [low if g == high else g for g in group]
    assert len(set(group)) > 5
    rows = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string").repartition(3)
    got = {r.doc_id: (r.component_id, r.n_shingles) for r in jaccard_join.similar_groups(rows, width=4, percent=85).collect()}
    assert got == {i: (g, len(sets[i])) for i, g in enumerate(group)}


def test_similar_vectors_match_brute_force(spark):
    rng = np.random.default_rng(2)
    base = rng.normal(size=(60, 16))
    all_ = np.concatenate([base, base[:30] + rng.normal(size=(30, 16)) * 0.1, base[:5] * 3])
    odd = [(1000, None), (1001, []), (1002, [0.0] * 16), (1003, [float("nan")] * 16), (1004, [None, 1.0])]
    rows = [(i, v.tolist()) for i, v in enumerate(all_)] + odd
    got = {r.vec_id: r.n_links for r in vector_join.similar_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    unit = all_ / np.linalg.norm(all_, axis=1, keepdims=True)
    want = dict(enumerate(((unit @ unit.T) >= 0.95).sum(1) - 1)) | {i: 0 for i, _ in odd}
    assert got == want


def test_url_rules(spark):
    urls = [None, "x", "http://A.b.NET/en/1?q", "https://b.net/q", "a://other.org/#x", "a://b.net"]
    rules = [("net", "/", "block"), ("b.net", "/en/", "allow")]
    rows = url_rules.judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), rules).orderBy("page_id").collect()
    assert [(r.rule, r.verdict) for r in rows] == [(None, "allow"), (None, "allow"), ("b.net/en/", "allow"), ("net/", "block"), (None, "allow"), (None, "allow")]


def test_benchmark_copies_with_edits(spark, docs):
    passage = "The quick brown fox jumps over the lazy dog near the old stone bridge at dawn."
    benchmark = spark.createDataFrame([(1, passage), (2, None), (3, "short")], "item_id long, text string")
    rows = [(1, "x " * 50 + passage.replace("lazy", "lzy") + " y"), (2, passage[:30]), (3, passage.upper()), (4, None)]
    found = decontaminate.find_passages(spark.createDataFrame(rows, "doc_id long, text string"), benchmark).collect()
    assert {(r.doc_id, r.item_id, r.edits) for r in found} == {(1, 1, 1), (3, 1, 0)}
    assert decontaminate.drop_contaminated(docs, benchmark).count() == docs.count()


def test_short_passages_are_found_as_whole_words(spark):
    benchmark = spark.createDataFrame([(1, "art is long"), (2, "What is the capital?"), (3, "yes")], "item_id long, text string")
    rows = [(1, "The part is longer. Art is long, they say."), (2, "the part is longer"), (3, "Q: what is the capital?"), (4, "what is a capital?"), (5, "yes")]
    found = decontaminate.find_passages(spark.createDataFrame(rows, "doc_id long, text string"), benchmark).collect()
    assert sorted((r.doc_id, r.item_id, r.start, r.edits) for r in found) == [(1, 1, 20, 0), (3, 2, 3, 0)]
    assert [r.item_id for r in decontaminate.unsearchable_passages(benchmark).collect()] == [3]


def test_copies_are_found_however_the_hits_are_cut(monkeypatch):
    passage = "abcdefghijklmnopqrstuvwxyz0123456789,;:!"
    copy = "".join("#" if i in (9, 19, 29) else c for i, c in enumerate(passage))  # as many edits as are allowed
    index = decontaminate.Passages([1], [passage], 0.08)
    for hits in (1, 2, 3, 4, 100):
        monkeypatch.setattr(decontaminate, "_HITS", hits)
        assert [x.tolist() for x in index.find(["-- " + copy + " --"])] == [[0], [0], [3], [3]]


def test_licence_notices(spark):
    texts = ["Some words.\nReleased under the MIT License.", "Licensed under CC BY-NC 4.0", "the licence of the poet", None, ""]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {(r.doc_id, r.licence) for r in licences.find_licences(rows).collect() if r.licence != "unknown"} == {(0, "MIT"), (1, "CC-BY-NC-4.0")}


def test_every_licence_of_a_text_is_found(spark):
    # The Zephyr licence and the texts around the notices are made up for the test.
    apart = "Released under the MIT License. " + "Rain fell on the old town. " * 40 + "Licensed under the Zephyr Data License."
    header = (
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License. "
        "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to "
        "in writing, software distributed under the License is distributed on an AS IS BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, "
        "either express or implied. See the License for the specific language governing permissions and limitations under the License."
    )
    texts = [
        apart, "Licensed under the MIT License or the Apache License, Version 2.0.", header,
        "Text: licensed under CC BY 4.0. Pictures: licensed under CC BY-NC 4.0.", "Licensed under CC BY-NC 4.0",
    ]
    found = licences.find_licences(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.licence) for r in found) == [
        (0, "MIT"), (0, "unknown"), (1, "Apache-2.0"), (1, "MIT"), (2, "Apache-2.0"), (3, "CC-BY-4.0"), (3, "CC-BY-NC-4.0"), (4, "CC-BY-NC-4.0"),
    ]


def test_gradients_match_differences():
    rng = np.random.default_rng(0)
    gru, windows, marks = language_id.ByteGru(3, units=4, kind=np.float64), rng.integers(0, 9, (5, 7)).astype(np.uint8), np.array([0, 1, 2, 0, 1])
    cnn, texts, labels = quality.ByteCnn(4, kind=np.float64), ["a" * 40, "some words here", "xyz " * 20], np.array([0, 1, 1])
    for model, data in ((gru, (windows, marks)), (cnn, (texts, labels))):
        _, gradients = model.gradients(*data)
        for weight, gradient in zip(model.weights, gradients):
            at = np.unravel_index(np.abs(gradient).argmax(), gradient.shape)
            old, losses = weight[at], []
            for step in (1e-5, -1e-5):
                weight[at] = old + step
                losses.append(model.gradients(*data)[0])
            weight[at] = old
            assert np.isclose((losses[0] - losses[1]) / 2e-5, gradient[at], rtol=1e-3)


def test_classifiers_on_held_out_rows(spark):
    rng = random.Random(3)
    words = {"aa": ["lorem", "ipsum", "dolor", "amet"], "bb": ["wzyk", "krzt", "szcz", "brzy"]}
    rows = [(i, " ".join(rng.choices(words[k], k=30)) + " ###" * (i % 3 == 0), k, int(i % 3 > 0)) for i, k in enumerate(["aa", "bb"] * 150)]
    docs = spark.createDataFrame([*rows, (900, None, "aa", 1), (901, "12", "aa", 1)], "doc_id long, text string, lang string, quality int")
    found = language_id.identify_languages(docs, F.col("doc_id") < 200, keep=["doc_id", "lang"]).where("row.doc_id >= 200").collect()
    assert all(r.lang_pred == ("und" if r.row.doc_id >= 900 else r.row.lang) for r in found)
    scored = quality.score_quality(docs.drop("quality"), docs, F.col("doc_id") < 200).where("row.doc_id between 200 and 299").collect()
    assert np.mean([r.predicted == int(r.row.doc_id % 3 > 0) for r in scored]) > 0.95


def test_only_known_languages_are_kept(spark):
    rng = np.random.default_rng(0)
    noise = " ".join("".join(rng.choice(list("abcdefghijklmnopqrstuvwxyz"), 6)) for _ in range(80))  # made up for the test
    russian = "Старик медленно шёл по деревне, пока дети играли на улице, а солнце исчезало за домами. " * 5
    columns = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "documents.parquet")).select("doc_id", "text", "lang")
    odd = spark.createDataFrame([(-1, noise, None), (-2, russian, None), (-3, "123 456", None)], columns.schema)
    kept = {r.doc_id for r in language_id.keep_known_languages(columns.unionAll(odd)).select("doc_id").collect()}
    clean = {r.doc_id for r in columns.where(F.col("text").rlike(r"\p{L}")).select("doc_id").collect()}
    assert kept == clean
    assert language_id.keep_known_languages(odd).count() == 3


def test_every_labelled_text_trains_the_network(spark):
    rows = [(i, ("lorem ipsum dolor ", "wzyk krzt szcz ")[i % 2] * 3 + str(i), ("aa", "bb")[i % 2]) for i in range(400)]  # made up for the test
    other = [*rows[:-1], (399, "another text", "bb")]
    start = language_id.ByteGru(3)
    first, second = (language_id.learn_from_all(spark.createDataFrame(r, "doc_id long, text string, lang string").coalesce(1), ["aa", "bb"], start, 100)
                     for r in (rows, other))
    assert any((a != b).any() for a, b in zip(first.weights, second.weights))
    windows, labels = language_id._windows([r[1] for r in rows]), np.array([r[0] % 2 for r in rows])
    assert first.gradients(windows, labels)[0] < start.gradients(windows, labels)[0]


def test_rare_languages_are_sampled(spark):
    rows = spark.range(20_000).selectExpr("id as doc_id", "if(id = 7, 'rare', 'common') as lang")
    counts = {r["lang"]: r["count"] for r in language_id.sample_languages(rows, 100).groupBy("lang").count().collect()}
    assert counts["rare"] == 1 and 60 <= counts["common"] <= 120
