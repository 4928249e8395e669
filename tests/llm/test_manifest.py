"""The Merkle manifest against a plain tree built in one piece."""

from __future__ import annotations

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from dealflow.llm import merkle

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, leaf string, at int"


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def plain_leaf(values) -> str:
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def plain_tree(leaves: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The root, and for every leaf the digests before and after it on each level."""
    level, paths, above = leaves, [[] for _ in leaves], list(range(len(leaves)))
    while len(level) > 1:
        for leaf, node in enumerate(above):
            first = node - node % 8
            paths[leaf].append(("".join(level[first:node]), "".join(level[node + 1 : first + 8])))
        level = [digest("".join(level[i : i + 8])) for i in range(0, len(level), 8)]
        above = [node // 8 for node in above]
    return level[0], paths


def plain_manifest(rows: list[tuple], changed) -> list[tuple]:
    """The rows that the operator should return; ``changed`` gives a row's text as received."""
    groups = {}
    for row in rows:
        doc_id, text, lang, source, n_chars = row[:5]
        leaf = plain_leaf([doc_id, source, lang, n_chars, text])
        groups.setdefault(lang, []).append((doc_id is not None, doc_id or 0, leaf, plain_leaf([doc_id, source, lang, n_chars, changed(row)]), doc_id))
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: plain_tree([r[2] for r in sorted(groups[g])]) for g in names}
    root, tops = plain_tree([trees[g][0] for g in names])
    out = []
    for g, top in zip(names, tops, strict=True):
        for (_, _, leaf, node, doc_id), path in zip(sorted(groups[g]), trees[g][1], strict=True):
            for before, after in path + top:
                node = digest(before + node + after)
            out.append((doc_id, leaf, trees[g][0], root, digest("".join(b + a for b, a in path + top)), node, node == root))
    return out


def odd_rows(sizes: dict) -> list[tuple]:
    pick = random.Random(5)
    rows = []
    for lang, n in sizes.items():
        rows += [(pick.randrange(10**6), f"Text {pick.random()} é" * pick.randint(0, 3), lang, pick.choice(["web", None, ""]), pick.choice([None, 7]), "clash", 3) for _ in range(n)]
    # Null fields, repeated rows and rows that share an id.
    return [*rows, *rows[:3], (None, None, "en", None, None, "x", 1), (None, "A", "en", None, None, "x", 1), (rows[0][0], "B", rows[0][2], "web", 1, "x", 1)]


# Small blocks swap roots over several rounds.
@pytest.mark.parametrize(("levels", "sizes"), [(1, {"en": 70, None: 9, "": 8, "é": 65, "z": 1}), (1, {"en": 1030, "de": 513}), (3, {"en": 600} | {f"l{i}": 2 for i in range(20)})])
def test_manifest_matches_a_plain_tree(spark, levels, sizes):
    rows = odd_rows(sizes)
    docs = spark.createDataFrame(rows, SCHEMA).repartition(4)
    altered = F.when(F.col("doc_id") % 3 == 0, F.upper("text")).otherwise(F.col("text"))
    found = merkle.prove_records(docs, received={"text": altered}, block_levels=levels).collect()
    expected = plain_manifest(rows, lambda r: r[1].upper() if r[0] is not None and r[0] % 3 == 0 and r[1] is not None else r[1])
    assert sorted(map(tuple, found), key=str) == sorted(expected, key=str)
    assert {r[-1] for r in expected} == {True, False}


def test_untouched_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a", "en", "web", 1, "x", 0)], SCHEMA)
    (row,) = merkle.prove_records(docs).collect()
    assert row.root == row.leaf == row.subroot == row.folded_root and row.verified
    assert row.proof_sha256 == digest("")
    assert merkle.prove_records(docs.where("false")).collect() == []
