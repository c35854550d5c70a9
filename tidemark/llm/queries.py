"""The operators of this package over a folder of tables, with production parameters."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import (
    decontaminate,
    jaccard_join,
    language_id,
    licences,
    packing,
    quality,
    ranked_search,
    source_mix,
    source_terms,
    token_counts,
    token_files,
    url_rules,
    vector_join,
)
from tidemark.workspace import new_folder

#: Host, path and verdict of each URL rule.
URL_RULES = [
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
]


def _table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/{name}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_counts_per_document(spark: SparkSession, tables: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds 1024 tokens."""
    return token_counts.count_tokens(_table(spark, tables, "documents"), _tokenizer("byte_bpe_50k.json"))


def token_file_index(spark: SparkSession, tables: str) -> DataFrame:
    """Writes every document's token ids to files and lists what the files hold, with a checksum each."""
    path = new_folder(spark, "token-files")
    token_files.write_token_files(_table(spark, tables, "documents"), _tokenizer("byte_bpe_50k.json"), path, end_id=2)
    rows = token_files.read_token_files(spark, path)
    return rows.select("doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def packed_sequences(spark: SparkSession, tables: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences, with a checksum of its ids."""
    placed = packing.pack_documents(_table(spark, tables, "documents"), _tokenizer("word_bpe_49k.json"))
    return placed.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")


def similar_vector_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of embeddings linked by a cosine of at least 0.95."""
    return vector_join.similar_vectors(_table(spark, tables, "embeddings"))


def judged_urls(spark: SparkSession, tables: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every crawled URL."""
    return url_rules.judge_urls(_table(spark, tables, "pages"), URL_RULES)


def benchmark_copies(spark: SparkSession, tables: str) -> DataFrame:
    """Documents that hold a copy of a benchmark passage, with the passage, its place and its edits."""
    return decontaminate.find_passages(_table(spark, tables, "documents"), _table(spark, tables, "benchmark"))


def similar_document_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of documents linked by a Jaccard similarity of at least 0.85 of their four-word shingles."""
    return jaccard_join.similar_groups(_table(spark, tables, "documents"), width=4, percent=85)


def quality_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Quality score of every document; documents with crc32(doc_id) mod 5 = 0 are never learned from."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    docs = _table(spark, tables, "documents").select("doc_id", "text")
    scored = quality.score_quality(docs, _table(spark, tables, "labels"), ~held_out)
    return scored.select("row.doc_id", "score", "predicted").select("doc_id", held_out.alias("held_out"), "score", "predicted")


def predicted_languages(spark: SparkSession, tables: str) -> DataFrame:
    """Language of every document; documents with crc32(doc_id) mod 4 = 2 are never learned from."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    docs = _table(spark, tables, "documents").select("doc_id", "text", "lang")
    found = language_id.identify_languages(docs, ~held_out)
    return found.select("row.doc_id", "lang_pred", "score").select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def licence_notices(spark: SparkSession, tables: str) -> DataFrame:
    """Licence families whose notices stand in each document."""
    return licences.find_licences(_table(spark, tables, "documents"))


def mixed_sources(spark: SparkSession, tables: str) -> DataFrame:
    """Words to take of every document so that sources weigh 5, 2, 1, repeating, in 1.5 times all words."""
    return source_mix.mix_sources(_table(spark, tables, "documents"), weights=(5, 2, 1), share=1.5, most=2)


def source_divergences(spark: SparkSession, tables: str) -> DataFrame:
    """How far the sources of each language are apart, and the ten terms that set each source apart most."""
    return source_terms.audit_sources(_table(spark, tables, "documents"), least=10, top=10)


def best_documents(spark: SparkSession, tables: str) -> DataFrame:
    """The 50 documents that match each benchmark passage best."""
    return ranked_search.search_documents(_table(spark, tables, "documents"), _table(spark, tables, "benchmark"), most=50)
