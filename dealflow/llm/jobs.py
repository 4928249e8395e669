"""Corpus jobs over a folder of tables, each with its production parameters.

Every job takes a Spark session and the folder that holds ``documents``, ``labels``, ``pages``,
``embeddings`` and ``benchmark`` (one Parquet table each) and returns its full result.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealflow.llm import (
    decontamination,
    embeddings,
    filter_audit,
    histogram_packing,
    jaccard,
    merkle,
    packing,
    quality,
    substrings,
    token_counts,
    url_rules,
    warc,
    word_spans,
)
from dealflow.session import kept_folder, work_folder


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def _tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def judge_page_urls(spark: SparkSession, root: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every crawled page's URL."""
    return url_rules.judge_urls(_table(spark, root, "pages"), url_rules.rules_frame(spark, url_rules.PAGE_RULES))


def count_document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds 512 tokens; texts counted by earlier runs are looked up."""
    return token_counts.count_tokens(_table(spark, root, "documents"), _tokenizer(), kept_folder(spark, "token-counts"))


def pack_document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Every document's tokens laid out in sequences of at most 1024."""
    return pack_texts(_table(spark, root, "documents"))


def pack_texts(docs: DataFrame) -> DataFrame:
    """The given documents' tokens laid out in sequences of at most 1024."""
    return packing.pack_documents(docs, _tokenizer())


def find_benchmark_passages(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document consists of benchmark passages."""
    return decontamination.find_contamination(_table(spark, root, "documents"), _table(spark, root, "benchmark"))


def score_document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document, and whether it belongs to the held-out third."""
    docs = _table(spark, root, "documents")
    voters = quality.fit_voters(docs, _table(spark, root, "labels"))
    return quality.score_documents(docs, voters).withColumn("held_out", quality.held_out())


def archive_crawled_pages(spark: SparkSession, root: str) -> DataFrame:
    """Every page's WARC record as read back from the archives."""
    return warc.archive_pages(_table(spark, root, "pages"), work_folder(spark, "archives"))


def group_similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    return jaccard.similar_groups(_table(spark, root, "documents"))


def link_similar_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Links and groups of embeddings with a cosine of at least 0.9."""
    return embeddings.link_embeddings(_table(spark, root, "embeddings"))


def remove_repeated_word_spans(spark: SparkSession, root: str) -> DataFrame:
    """Words of every document that belong to passages of earlier documents, and a digest of the rest."""
    cut = word_spans.remove_copied(_table(spark, root, "documents"), work_folder(spark, "word-spans"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def remove_repeated_substrings(spark: SparkSession, root: str) -> DataFrame:
    """Bytes of every document that belong to strings occurring earlier, and a digest of the rest."""
    cut = substrings.remove_repeated(_table(spark, root, "documents"), work_folder(spark, "substrings"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def verify_document_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Manifest proofs of every document, checked against a copy in which a third of the texts lost their capitals."""
    damaged = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(3)) == 0
    lowered = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return merkle.prove_records(_table(spark, root, "documents"), received={"text": F.when(damaged, lowered).otherwise(F.col("text"))})


def pack_documents_by_length(spark: SparkSession, root: str) -> DataFrame:
    """Every document's tokens laid out in sequences of at most 2048 with little padding."""
    return histogram_packing.pack_by_histogram(_table(spark, root, "documents"), _tokenizer())


def audit_document_filters(spark: SparkSession, root: str) -> DataFrame:
    """What five common filters remove from each source, in every order."""
    conditions = filter_audit.text_conditions(F.coalesce("text", F.lit("")))
    return filter_audit.audit_filters(_table(spark, root, "documents"), _table(spark, root, "labels"), conditions)
