"""From raw documents to packed training sequences.

Each stage is a function of the Spark session, the documents its predecessor kept and the folder of
tables.  All but the last return documents with their usual columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dealflow.llm import decontamination, jaccard, quality, substrings
from dealflow.llm.jobs import pack_texts
from dealflow.llm.skew import attach
from dealflow.session import work_folder


def _table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir.rstrip('/')}/{name}.parquet")


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that similar labelled documents vote for."""
    voters = quality.fit_voters(docs, _table(spark, sf_dir, "labels"))
    return quality.score_documents(docs, voters, keep=docs.columns).where("predicted = 1").select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near copies, the row with the smallest id; documents without words stay.

    Near copies share four fifths or more of their five-word shingles, so a copy with a passage added or cut counts, too.
    Rows are told apart by a number of their own, since ids can be missing or repeat.
    """
    folder = work_folder(spark, "numbered")
    docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("doc")).write.parquet(folder)
    numbered = spark.read.parquet(folder)
    texts = numbered.select("row", F.col("doc.text").alias("text"))
    groups = jaccard.similar_groups(texts, id_col="row", shingle_words=5, threshold=(80, 100))
    members = groups.select("row", F.col("component_id").cast("string").alias("group")).join(numbered.select("row", F.col("doc.doc_id").alias("id")), "row")
    first = members.groupBy("group").agg(F.min(F.struct(F.col("id").isNull().alias("unnamed"), "id", "row"))["row"].alias("first"))
    spare = attach(members, first, "group").where("row != first").select("row")
    return numbered.join(spare, "row", "left_anti").select("doc.*")


def _whole_characters(kept: Column) -> Column:
    """Bytes as text without those of characters that a cut has split; replacement characters of the text itself stay."""
    mark, replaced = "\ufffe", "\ufffd"

    def swap(text: Column, old: str, new: str) -> Column:
        return F.replace(text, F.lit(old), F.lit(new))

    escaped = swap(swap(kept.cast("string"), mark, f"{mark}a"), replaced, f"{mark}b")
    whole = swap(F.make_valid_utf8(escaped), replaced, "")
    return swap(swap(whole, f"{mark}b", replaced), f"{mark}a", mark)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the strings that occur earlier; those of which nothing is left go."""
    cut = substrings.remove_repeated(docs, work_folder(spark, "substrings"), keep=docs.columns)
    cut = cut.withColumn("text", F.when(F.col("n_removed") > 0, _whole_characters(F.col("kept"))).otherwise(F.col("text")))
    cut = cut.where((F.col("n_removed") == 0) | (F.trim("text") != ""))
    return cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents of which less than one word in twenty belongs to benchmark passages."""
    found = decontamination.find_contamination(docs, _table(spark, sf_dir, "benchmark"), keep=docs.columns)
    return found.where(~F.col("contaminated")).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The remaining documents' tokens laid out in training sequences."""
    return pack_texts(docs)


STAGES = [
    ("quality", drop_low_quality),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("benchmark passages", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is stored before the next stage reads it."""
    folder, docs = work_folder(spark, "corpus"), _table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
