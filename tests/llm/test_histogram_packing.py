"""Packing by the histogram: every document comes back whole, and little room is wasted."""

from __future__ import annotations

import itertools
import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest

from dealflow.llm.histogram_packing import pack_by_histogram, shortest_pack_first

SCHEMA = "doc_id long, text string, length string, rank int"


@pytest.fixture(scope="module")
def tokenizer():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "byte_bpe_50k.json")


def totals(histogram: dict[int, int], size: int) -> list[int]:
    """Tokens of every sequence of a plan, after checking that places neither overlap nor leave holes."""
    plan = shortest_pack_first(histogram, size)
    parts: dict[int, list[tuple[int, int]]] = {}
    for length, count in histogram.items():
        if length:
            for sequence, offset in zip(*plan.places(np.full(count, length), np.arange(count)), strict=True):
                parts.setdefault(int(sequence), []).append((int(offset), length))
    for length, sequence, offset in plan.cuts(0, histogram.get(0, 0)) if plan.gaps else ():
        parts.setdefault(sequence, []).append((offset, length))
    for own in parts.values():
        own.sort()
        assert [o for o, _ in own] == [0, *itertools.accumulate(n for _, n in own)][:-1]
    assert len(parts) == plan.sequences
    return [sum(n for _, n in own) for own in parts.values()]


def test_documents_go_to_the_shortest_sequences():
    # Worked by hand: the second five joins the first, the three joins the seven.
    assert sorted(totals({7: 1, 5: 2, 3: 1}, 10)) == [10, 10]
    # Sixes stand alone, the three goes to the first of them.
    assert sorted(totals({6: 2, 3: 1}, 10)) == [6, 9]
    assert sorted(totals({4: 5}, 10)) == [4, 8, 8]
    # One loose token fills the nine, four the six, the last three make sequences of two and one.
    assert sorted(totals({6: 2, 3: 1, 0: 8}, 10)) == [1, 2, 10, 10]
    assert totals({}, 10) == []


def test_plans_hold_any_histogram():
    pick = random.Random(2)
    for _ in range(200):
        size = 1 << pick.randint(0, 6)
        histogram = {n: pick.randint(1, 40) for n in pick.sample(range(size + 1), pick.randint(0, size))}
        found = totals(histogram, size)
        assert sum(found) == sum(c * (n or 1) for n, c in histogram.items())
        assert max(found, default=0) <= size


def test_the_plan_stays_small_and_full():
    pick = random.Random(4)
    histogram = Counter(min(2047, int(pick.lognormvariate(5.5, 1.3)) + 1) for _ in range(100_000))
    histogram = {n: 10_000 * c for n, c in histogram.items()}
    plan = shortest_pack_first(histogram, 2048)
    assert sum(n * c for n, c in histogram.items()) > 0.98 * 2048 * plan.sequences
    assert len(plan.slots) < 100_000


def test_documents_come_back_whole(spark, tokenizer):
    from tokenizers import Tokenizer

    pick = random.Random(8)
    texts = dict(enumerate(["", None, "one", *[" ".join(pick.choices(["tea", "río", "Ж", "12", "\n"], k=pick.choice([3, 20, 40, 90, 700]))) for _ in range(150)]]))
    rows = [(i, t, "clash", 1) for i, t in texts.items()]
    docs = spark.createDataFrame([*rows, (None, "one", "clash", 1)], SCHEMA).repartition(4)
    pieces = pack_by_histogram(docs, tokenizer, size=64).collect()
    library, by_doc, by_sequence = Tokenizer.from_file(tokenizer), {}, {}
    for p in pieces:
        by_doc.setdefault(p.doc_id, []).append(p)
        by_sequence.setdefault(p.sequence_id, []).append(p)
    assert set(by_doc) == {*texts, None}
    for i, own in by_doc.items():
        ids = [*library.encode(texts.get(i, "one") or "", add_special_tokens=False).ids, 1]
        own.sort(key=lambda p: p.start)
        assert [p.start for p in own] == [0, *itertools.accumulate(p.length for p in own)][:-1]
        assert sum(p.length for p in own) == len(ids) == own[0].doc_tokens
        assert all(p.ids_crc32 == zlib.crc32(np.array(ids[p.start : p.start + p.length], "<u4").tobytes()) for p in own)
    sums = []
    for own in by_sequence.values():
        own.sort(key=lambda p: p.offset)
        assert [p.offset for p in own] == [0, *itertools.accumulate(p.length for p in own)][:-1]
        sums.append(sum(p.length for p in own))
    # Long documents give enough loose tokens to fill every sequence.
    assert all(n <= 64 and n.bit_count() == 1 for n in sums)


def test_repeated_rows_and_no_rows(spark, tokenizer):
    docs = spark.createDataFrame([(1, "same", "x", 1)] * 3, SCHEMA)
    assert len(pack_by_histogram(docs, tokenizer).collect()) == 3
    assert pack_by_histogram(docs.where("false"), tokenizer).collect() == []
