"""The stages of the corpus pipeline that keep or drop documents, on small made-up documents."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tidemark.llm.training import share_of

TEXT = [" ".join(f"{letter}{i}" for i in range(120)) for letter in "abcd"]
PASSAGE = "which of these made up answers to a made up question is the right one"


@pytest.fixture
def tables(spark, tmp_path):
    spark.createDataFrame([(1, PASSAGE)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def documents(spark, rows):
    return spark.createDataFrame([(i, t, i, "x", 3) for i, t in rows], "doc_id long, text string, first_id long, same_id string, rows int")


def ids(found):
    return sorted((r.doc_id for r in found.collect()), key=str)


def test_one_of_each_group_stays(spark, tables):
    rows = [(1, TEXT[0]), (2, TEXT[0] + " more"), (3, TEXT[1]), (4, None), (5, None), (6, TEXT[0]), (7, "short"), (8, "Short")]
    docs = documents(spark, rows)
    found = corpus_pipeline.one_of_each(spark, docs, tables)
    assert found.columns == docs.columns and ids(found) == [1, 3, 4, 5, 7]


def test_rows_that_share_an_id_stay_if_their_texts_differ(spark, tables):
    rows = [(1, TEXT[0]), (1, TEXT[0]), (1, TEXT[1]), (2, TEXT[1]), (3, TEXT[2]), (None, TEXT[3]), (None, TEXT[3])]
    found = corpus_pipeline.one_of_each(spark, documents(spark, rows), tables)
    assert sorted((r.text for r in found.where("doc_id = 1").collect())) == TEXT[:2] and 3 in ids(found) and 2 not in ids(found)


def test_documents_with_benchmark_passages_go(spark, tables):
    rows = [(1, f"intro {PASSAGE} outro"), (2, "clean"), (None, PASSAGE.upper()), (None, "clean"), (3, None), (4, "")]
    found = corpus_pipeline.without_benchmarks(spark, documents(spark, rows), tables)
    assert ids(found) == [2, 3, 4, None]
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and corpus_pipeline.without_benchmarks(spark, documents(spark, []), tables).count() == 0


@pytest.mark.parametrize("total", [10_000, 3 * 10**7, 10**10, 10**16])
def test_shares_of_very_large_tables_are_not_empty(spark, total):
    rows = 200_000
    share = 10_000 / total * 10 ** max(0, len(str(total)) - 8)
    found = spark.range(rows).where(share_of(F.col("id"), int(share * total), total)).count()
    assert found == pytest.approx(rows * share, rel=0.35) if share < 1 else found == rows
    assert spark.range(1).select(share_of(F.lit(1), 1, total)).first()[0] in (True, False)
