"""The filter audit against filters that really run in every order."""

from __future__ import annotations

import random
import re
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from dealflow.llm import filter_audit

SCHEMA = "doc_id long, text string, source string, n long, digest string, mask int"


def plain_failures(rows: list[tuple]) -> list[set[str]]:
    failures = []
    for doc_id, text, *_ in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = {
            "A": len(words) < 200,
            "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
            "D": re.search(r"[#$%&*|]", text) is not None,
            "E": doc_id is not None and any(o[0] is not None and o[0] < doc_id and (o[1] or "") == text for o in rows),
        }
        failures.append({name for name, failed in fails.items() if failed})
    return failures


def plain_audit(rows: list[tuple], labels: dict[int, tuple]) -> set[tuple]:
    failures = plain_failures(rows)
    out = {}
    for part in {r[2] or "" for r in rows}:
        own = [(labels.get(r[0], (None, None)), f) for r, f in zip(rows, failures, strict=True) if (r[2] or "") == part]
        total = dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = own
            for step, name in enumerate(order, 1):
                gone = [x for x in left if name in x[1]]
                left = [x for x in left if name not in x[1]]
                total[name] += len(gone)
                failing = sum(name in f for _, f in own)
                out[part, "".join(order), step] = [len(left), len(gone), failing - len(gone), sum(f == {name} for _, f in own), sum(m[0] == 1 for m, _ in gone), sum(m[1] == 1 for m, _ in gone)]
        for (p, order, step), counts in out.items():
            if p == part:
                counts.append(total[order[step - 1]])
    return {(*key, *counts) for key, counts in out.items()}


@pytest.fixture(scope="module")
def rows():
    pick = random.Random(11)
    texts = [" ".join(pick.choices(["tea", "Ink", "é&", "río", "b", "ZZ"], k=n)) for n in (3, 199, 200, 201, 260)]
    texts += [" ".join(f"w{i}" for i in range(pick.randint(150, 400))) + pick.choice(["", "|", " X" * 60, "\t\n　"]) for _ in range(25)]
    texts += [None, "", " \t\r\n", "A" * 50 + "b" * 2450, "A" * 51 + "b" * 2449, "\x1cx \x0b y"]
    found = [(i, t, pick.choice(["web", "books", None, ""]), 1, "x", 9) for i, t in enumerate(texts)]
    copies = [(100 + i, pick.choice(texts), pick.choice(["web", "books"]), 1, "x", 9) for i in range(30)]
    # Repeated rows, a repeated id with another text, and null ids.
    return [*found, *copies, found[2], found[2], copies[0], (5, "other", "web", 1, "x", 9), (None, texts[6], "web", 1, "x", 9), (None, "only here", "web", 1, "x", 9)]


def test_audit_matches_running_every_order(spark, rows):
    marks = {i: (i % 3 % 2, None if i % 5 else 1) for i in range(0, 130, 2)}
    labels = spark.createDataFrame([(i, *m) for i, m in marks.items()] + [(4, 0, 0), (None, 1, 1)], "doc_id long, quality int, toxic int")
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    conditions = filter_audit.text_conditions(F.coalesce("text", F.lit("")))
    # With eight cells every text counts as a possible repeat.
    for cells in (filter_audit.MOST_CELLS, 8):
        found = filter_audit.audit_filters(docs, labels, conditions, most_cells=cells).collect()
        assert len(found) == 3 * 600
        assert set(map(tuple, found)) == plain_audit(rows, marks)


def test_sketch_clears_single_texts_only(spark):
    keys = [f"k{i}" for i in range(3000)] + [f"k{i}" for i in range(0, 300, 3)]
    left = filter_audit.possible_repeats(spark.createDataFrame([(k,) for k in keys], "key string"), "key").collect()
    assert {k for (k,) in left} >= {f"k{i}" for i in range(0, 300, 3)}
    assert len(left) < 600


def test_no_documents(spark):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    docs = spark.createDataFrame([], SCHEMA)
    assert filter_audit.audit_filters(docs, labels, filter_audit.text_conditions(F.col("text"))).collect() == []
