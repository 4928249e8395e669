"""Token counts with a cache keyed by content and tokenizer digests.

Each distinct text is encoded once.  Its count is appended to the cache, so later runs, and other
documents with the same text, only look it up.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealflow.llm.skew import attach
from dealflow.llm.tokenizing import TokenizerFile

CACHE_SCHEMA = "content_digest string, tokenizer_digest string, n_tokens long"


def read_cache(docs: DataFrame, cache_path: str) -> DataFrame:
    """The cached counts, or an empty table when the cache does not exist yet."""
    spark = docs.sparkSession
    try:
        return spark.read.schema(CACHE_SCHEMA).option("recursiveFileLookup", "true").parquet(cache_path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], CACHE_SCHEMA)


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str,
    cache_path: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    limit: int = 512,
) -> DataFrame:
    """One row per document: the id, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens).

    Counts are those of the tokenizer's library without added special tokens.  The only
    normalisation of a text is null to empty, since any other would change its count.  Repeated
    rows each keep their row; other columns of ``docs`` are ignored.  ``cache_path`` is a folder that
    all executors share; missing counts are encoded and appended to it before this returns.
    Each run adds a folder of its own, so several may fill one cache at the same time.
    """
    file = TokenizerFile(tokenizer_path)
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).alias("_id"), F.octet_length(text).cast("long").alias("n_bytes"), F.sha2(text, 256).alias("content_digest"))
    cached = read_cache(docs, cache_path).where(F.col("tokenizer_digest") == file.digest)
    # Copies of a text are combined before the shuffle, so a text that fills a third of the rows travels once per task.
    texts = docs.select(F.sha2(text, 256).alias("content_digest"), text.alias("text")).groupBy("content_digest").agg(F.first("text").alias("text"))
    misses = texts.join(cached.select("content_digest"), "content_digest", "left_anti")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids = file.encoder()
        for batch in batches:
            counts = [len(ids(t.as_py())) // 4 for t in batch.column("text")]
            digests = batch.column("content_digest")
            yield pa.RecordBatch.from_arrays(
                [digests, pa.array([file.digest] * len(counts), pa.string()), pa.array(counts, pa.int64())],
                ["content_digest", "tokenizer_digest", "n_tokens"],
            )

    misses.mapInArrow(encode, CACHE_SCHEMA).write.parquet(f"{cache_path.rstrip('/')}/{uuid.uuid4().hex}")
    # A text counted by two runs at once is in the cache twice, with the same count.
    known = read_cache(docs, cache_path).where(F.col("tokenizer_digest") == file.digest).groupBy("content_digest").agg(F.max("n_tokens").alias("n_tokens"))
    return attach(rows, known, "content_digest").select(
        F.col("_id").alias(id_col), "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit")
    )
