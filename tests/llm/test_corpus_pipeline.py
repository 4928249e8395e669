"""The corpus pipeline from stored documents to packed sequences."""

from __future__ import annotations

import os

import pytest

import corpus_pipeline
from dealflow.session import work_folder


def test_stages_hand_on_documents(spark, sf0001):
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    folder = work_folder(spark, "pipeline")
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    columns, kept = docs.dtypes, {r.doc_id for r in docs.select("doc_id").collect()}
    for number, (name, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        stage(spark, docs, sf0001).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
        left = {r.doc_id for r in docs.select("doc_id").collect()}
        assert docs.dtypes == columns, name
        assert left and left <= kept, name
        kept = left
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, sf0001)
    assert {r.doc_id for r in packed.select("doc_id").distinct().collect()} == kept


def test_copies_with_an_added_passage_are_near_duplicates(spark):
    words = [f"w{i}" for i in range(200)]
    # Invented texts: the second shares 100 of 122 five-word shingles with the first, the third 100 of 130.
    texts = {1: words[:104], 2: words[:126], 3: [*words[150:180], *words[:104]], 4: words[126:150]}
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in texts.items()], "doc_id long, text string")
    assert sorted(r.doc_id for r in corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()) == [1, 3, 4]


def test_rows_that_share_an_id_are_judged_singly(spark):
    words = [f"w{i}" for i in range(200)]
    copied, own, other = " ".join(words[:100]), " ".join(words[100:150]), " ".join(words[150:])
    # Invented rows: 7 stands for a copy of 3 and for a text of its own, which is stored twice.
    rows = [(3, copied), (7, copied), (7, own), (7, own), (None, other), (None, other), (None, copied), (8, ""), (9, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    left = [(r.doc_id, r.text) for r in corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()]
    assert sorted(left, key=str) == sorted([(3, copied), (7, own), (None, other), (8, ""), (9, None)], key=str)


def test_cut_documents_keep_their_own_replacement_characters(spark):
    passage = "é" + "".join(f"{i:03}" for i in range(60))
    # Both letters begin with the same byte, so the second copy of the passage is cut within a character.
    rows = [(1, "a é" + passage), (2, "\ufffd \ufffeb ê" + passage[1:] + " end"), (3, passage), (4, "short")]
    docs = spark.createDataFrame([(i, t, len(t)) for i, t in rows], "doc_id long, text string, n_chars int")
    left = {r.doc_id: (r.text, r.n_chars) for r in corpus_pipeline.cut_repeated_passages(spark, docs, "").collect()}
    assert left == {1: (rows[0][1], len(rows[0][1])), 2: ("\ufffd \ufffeb ê end", 10), 4: ("short", 5)}


def test_documents_with_benchmark_passages_go(spark):
    folder = work_folder(spark, "tables")
    item = " ".join(f"q{i}" for i in range(20))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    filler = " ".join(f"w{i}" for i in range(100))
    docs = spark.createDataFrame([(1, f"{filler} {item}"), (2, filler), (3, f"{filler} " * 5 + item), (4, None)], "doc_id long, text string")
    assert sorted(r.doc_id for r in corpus_pipeline.drop_contaminated(spark, docs, folder).collect()) == [2, 3, 4]


def test_documents_like_poor_ones_go(spark):
    folder = work_folder(spark, "tables")
    # Invented prose; the poor half carries marks after every word.
    texts = {i: (" " if i % 2 else " ### ").join(f"{chr(97 + (i * k) % 26)}word" for k in range(40)) for i in range(1, 121)}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    spark.createDataFrame([(i, i % 2) for i in range(1, 81)], "doc_id long, quality int").write.parquet(f"{folder}/labels.parquet")
    assert sorted(r.doc_id for r in corpus_pipeline.drop_low_quality(spark, docs, folder).collect()) == list(range(1, 121, 2))
