"""Turns raw documents into packed training sequences.

Each stage takes (spark, docs, tables) and works on all that the stage before it kept; its result
is written as Parquet and read again.  All stages but the last return the columns of documents.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.decontaminate import drop_contaminated
from tidemark.llm.jaccard_join import similar_groups, small
from tidemark.llm.language_id import keep_known_languages
from tidemark.llm.packing import pack_documents
from tidemark.llm.quality import score_quality
from tidemark.workspace import new_folder


def known_language(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keeps documents in a language that the labelled ones are written in, or all if none is labelled."""
    return keep_known_languages(docs)


def good_quality(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keeps documents that the quality classifier accepts."""
    labels = spark.read.parquet(f"{tables}/labels.parquet")
    return score_quality(docs, labels, F.lit(True), keep=docs.columns).where("predicted = 1").select("row.*")


def one_of_each(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keeps one document of each group that shares four fifths of its five-word shingles.

    Of rows that share a doc_id, those with different texts all stay.
    """
    groups = similar_groups(docs, width=5, percent=80)
    by_id = groups.groupBy("doc_id").agg(F.max(F.col("doc_id").eqNullSafe(F.col("component_id"))).alias("stays"), F.count("*").alias("rows")).checkpoint()

    def among(ids: DataFrame) -> Column:
        return docs["doc_id"].eqNullSafe(ids["doc_id"])

    # Only the ids to drop are sent around, not the texts.
    dropped, repeated = small(by_id.where("not stays").select("doc_id")), by_id.where("stays and rows > 1").select("doc_id")
    kept = docs.join(dropped, among(dropped), "left_anti")
    if repeated.isEmpty():
        return kept
    once = kept.join(small(repeated), among(repeated), "left_anti")
    return once.unionAll(kept.join(small(repeated), among(repeated), "left_semi").dropDuplicates(["doc_id", "text"]))


def without_benchmarks(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drops documents that hold a copy of a benchmark passage."""
    return drop_contaminated(docs, spark.read.parquet(f"{tables}/benchmark.parquet"))


def training_sequences(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Packs the tokens of every document into sequences of 2048."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("language", known_language),
    ("quality", good_quality),
    ("near duplicates", one_of_each),
    ("benchmark copies", without_benchmarks),
    ("sequences", training_sequences),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Applies every stage to the documents table and returns the packed sequences' pieces."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    folder = new_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
