"""Corpus operators on small texts, compared with plain versions of the same rules."""

from __future__ import annotations

import hashlib
import itertools
import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest

from dealflow.llm import decontamination, jaccard, jobs, packing, substrings, text_arrays, token_counts, word_spans
from dealflow.llm.text_arrays import text_slices, words_of
from dealflow.session import work_folder

SPACED = re.compile(r"[^\x20\x09-\x0D]+")
ALPHANUMERIC = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
DOCS = "doc_id long, text string, score string, n_words int, row string"


@pytest.fixture(scope="module")
def tokenizer():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "byte_bpe_50k.json")


def made_up_texts() -> list[str | None]:
    """Invented texts with copies, near copies, shared passages, repeated words and odd characters."""
    pick = random.Random(7)
    words = ["".join(pick.choices("abcdeéßñ", k=pick.randint(1, 7))) for _ in range(300)]

    def prose(n: int) -> list[str]:
        return pick.choices(words, k=n)

    passage, base = prose(40), prose(120)
    texts: list[str | None] = [" ".join(prose(pick.randint(1, 150))) for _ in range(25)]
    texts += [" ".join(prose(30) + passage[: pick.randint(12, 40)] + prose(20)) for _ in range(12)]
    for edits in (1, 1, 2, 3, 4, 5, 9):
        near = list(base)
        for _ in range(edits):
            near[pick.randrange(len(near))] = pick.choice(words)
        texts.append(" ".join(near))
    texts += [" ".join(base)] * 4 + [texts[0], texts[0].upper(), "De " * 90, "De " * 120, "a" * 350, "", "", None, None]
    return texts + [" \t\n ", "one", "one two", "ONE two", "x y 　 z\r\n\x1fq", "😀" * 60, " ".join(base * 60), " ".join(passage) + "\n\n" + " ".join(passage)]


@pytest.fixture(scope="module")
def texts():
    return dict(enumerate(made_up_texts()))


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "kept aside", 5, "x") for i, t in texts.items()]
    return spark.createDataFrame(rows, DOCS).repartition(5).cache()


def test_substrings_match_a_scan_of_all_windows(spark, docs, texts):
    found = {r.doc_id: r for r in substrings.remove_repeated(docs, work_folder(spark, "t"), keep=["doc_id", "score"]).collect()}
    seen: set[bytes] = set()
    for i, text in sorted(texts.items()):
        body = (text or "").encode()
        gone = [False] * len(body)
        for at in range(len(body) - 99):
            window = body[at : at + 100]
            if window in seen:
                gone[at : at + 100] = [True] * 100
            seen.add(window)
        row = found.pop(i)
        assert bytes(row.kept) == bytes(b for b, g in zip(body, gone, strict=True) if not g), i
        assert (row.n_bytes, row.n_removed, row.n_spans) == (len(body), sum(gone), sum(k for k, _ in itertools.groupby(gone))), i
        assert row.score == "kept aside"
    assert not found


def test_word_spans_match_a_scan_of_all_windows(spark, docs, texts):
    found = {r.doc_id: r for r in word_spans.remove_copied(docs, work_folder(spark, "t")).collect()}
    first: dict[tuple[str, ...], int] = {}
    for i, text in sorted(texts.items()):
        words = SPACED.findall(text or "")
        gone = [False] * len(words)
        for at in range(len(words) - 12):
            if first.setdefault(tuple(words[at : at + 13]), i) < i:
                gone[at : at + 13] = [True] * 13
        row = found.pop(i)
        assert row.kept == " ".join(w for w, g in zip(words, gone, strict=True) if not g), i
        assert (row.n_words, row.n_removed) == (len(words), sum(gone)), i
    assert not found


def test_rows_that_share_an_id_are_not_earlier_than_each_other(spark):
    text = " ".join(f"w{i}" for i in range(40))
    rows = [(1, text), (1, text), (1, text + " more"), (None, text), (2, text)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    removed = [(r.doc_id, r.n_words, r.n_removed) for r in word_spans.remove_copied(docs, work_folder(spark, "t")).collect()]
    assert sorted(removed, key=str) == sorted([(1, 40, 0), (1, 40, 0), (1, 41, 0), (None, 40, 40), (2, 40, 40)], key=str)


def plain_sets(texts: dict[int, str | None]) -> dict[int, set[tuple[str, ...]]]:
    sets = {}
    for i, text in texts.items():
        words = SPACED.findall((text or "").translate(LOWER))
        sets[i] = ({tuple(words[k : k + 3]) for k in range(len(words) - 2)} or {tuple(words)}) if words else set()
    return sets


def plain_groups(sets: dict[int, set]) -> dict[int, int]:
    groups = {i: i for i in sets}
    for a, b in itertools.combinations(sorted(sets), 2):
        shared, union = len(sets[a] & sets[b]), len(sets[a] | sets[b])
        if union and 100 * shared >= 90 * union and groups[a] != groups[b]:
            low, high = sorted((groups[a], groups[b]))
            groups = {i: low if g == high else g for i, g in groups.items()}
    return groups


def test_similar_groups_match_all_pairs(docs, texts):
    found = {r.doc_id: r for r in jaccard.similar_groups(docs).collect()}
    sets = plain_sets(texts)
    groups = plain_groups(sets)
    assert {i: (r.n_shingles, r.component_id) for i, r in found.items()} == {i: (len(sets[i]), groups[i]) for i in texts}


def test_large_groups_are_compared_in_pieces(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "PIECE_ROWS", 7)
    pick = random.Random(3)
    base = [f"w{i}" for i in range(150)]
    texts = {}
    for i in range(60):
        near = list(base)
        for at in pick.sample(range(150), pick.randint(0, 5)):
            near[at] = f"x{pick.randrange(40)}"
        texts[i] = " ".join(near)
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    assert {r.doc_id: r.component_id for r in jaccard.similar_groups(docs).collect()} == plain_groups(plain_sets(texts))


def test_many_short_texts_keep_their_own_sets():
    texts = [f"a b{i % 7} c d" for i in range(70_000)]
    sizes = np.concatenate([np.diff(bounds) for _, _, bounds in jaccard.shingle_sets(pa.array(texts), 3)])
    assert sizes.tolist() == [2] * 70_000


def test_contamination_matches_a_scan_of_all_windows(spark, docs, texts, monkeypatch):
    long = [t for t in texts.values() if t and len(t) > 300]
    items = {10: " ".join(long[0].split()[5:30]), 9: long[30], 2: "one TWO", 3: " ".join(long[1].split()[:13]), 4: "", 5: None, 100: "De De De De", None: long[2]}
    benchmark = spark.createDataFrame(list(items.items()), "item_id long, text string")

    def words(text: str | None) -> list[str]:
        return ALPHANUMERIC.findall((text or "").translate(LOWER))

    expected = {}
    for i, text in texts.items():
        own, hit, found = words(text), set(), set()
        for item, item_text in items.items():
            theirs = words(item_text)
            size = min(13, len(theirs))
            windows = {tuple(theirs[k : k + size]) for k in range(len(theirs) - size + 1)} if size and item is not None else set()
            for k in range(len(own) - size + 1):
                if tuple(own[k : k + size]) in windows:
                    hit.update(range(k, k + size))
                    found.add(str(item))
        digest = hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
        expected[i] = (len(own), len(hit), len(found), digest, bool(hit) and 20 * len(hit) >= len(own))
    # With 64 bits nearly every fingerprint passes the bitmap and only the joins decide.
    for bits in (decontamination.BITMAP_BITS, 6):
        monkeypatch.setattr(decontamination, "BITMAP_BITS", bits)
        rows = decontamination.find_contamination(docs, benchmark, keep=["doc_id", "n_words"]).collect()
        assert {r.doc_id: (r.n_words, r.n_hit, r.n_items, r.items_sha256, r.contaminated) for r in rows} == expected


def test_long_texts_travel_in_small_batches(spark):
    setting = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(setting, None)
    texts = spark.range(0, 3000, 1, 1).selectExpr("repeat('long text ', 1000) as text")

    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([batch.nbytes])], ["size"])

    try:
        spark.conf.unset(setting)
        text_arrays.limit_batches(spark)
        found = [r.size for r in texts.mapInArrow(sizes, "size long").collect()]
        assert sum(found) > 3000 * 10_000 and max(found) < 1.1 * text_arrays.BATCH_BYTES
        spark.conf.set(setting, "1m")
        text_arrays.limit_batches(spark)
        assert spark.conf.get(setting) == "1m"
    finally:
        spark.conf.unset(setting)
        if before is not None:
            spark.conf.set(setting, before)


def test_long_repetitive_words_have_different_hashes():
    # A Thue-Morse word and its complement: their power sums are equal from 1,024 bytes on.
    word = b"".join(b"ab"[i.bit_count() % 2 :][:1] for i in range(4096))
    texts = pa.array([word.decode(), word.translate(bytes.maketrans(b"ab", b"ba")).decode(), word.decode() + "a", "b " + word.decode()])
    ((_, data, offsets),) = text_slices(texts)
    hashes = words_of(data, offsets, text_arrays.SPACED, lower=True).hashes
    assert hashes[0] == hashes[4] and len(set(hashes.tolist())) == 4


def test_token_counts_match_the_library_and_fill_the_cache(spark, docs, texts, tokenizer):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(tokenizer)
    cache = work_folder(spark, "cache")
    first = token_counts.count_tokens(docs, tokenizer, cache, limit=100).collect()
    for row in first:
        text = texts[row.doc_id] or ""
        tokens = len(library.encode(text, add_special_tokens=False).ids)
        assert (row.n_bytes, row.n_tokens, row.over_limit) == (len(text.encode()), tokens, tokens > 100)
    assert len(first) == len(texts)
    stored = token_counts.read_cache(docs, cache).count()
    assert stored == len({t or "" for t in texts.values()})
    again = token_counts.count_tokens(docs, tokenizer, cache, limit=100).collect()
    assert sorted(again) == sorted(first)
    assert token_counts.read_cache(docs, cache).count() == stored


def test_a_second_run_encodes_no_text_again(spark, sf0001, tokenizer, monkeypatch):
    first = sorted(jobs.count_document_tokens(spark, sf0001).collect())

    def refuse(*_):
        raise AssertionError("a cached text was encoded")

    monkeypatch.setattr(token_counts.TokenizerFile, "encoder", lambda self: refuse)
    assert sorted(jobs.count_document_tokens(spark, sf0001).collect()) == first


def test_encoder_gives_the_ids_of_the_tokenizers_library(tokenizer):
    from tokenizers import Tokenizer

    from dealflow.llm.tokenizing import TokenizerFile

    odd = ["a  b", " a", "a \n b", "a\n ", "x<|endoftext|> y  <|endoftext|>", "it's 'tis ' s", "12 34,56 a_b -- \x1c x", "　 x ᠎ y", "é è,, ça.!"]
    library, encode = Tokenizer.from_file(tokenizer), TokenizerFile(tokenizer).encoder()
    long = ["a" * 300_000, " " * 300_000 + "x", " " * 1_200_000 + "x"]
    for text in odd + long + [t for t in made_up_texts() if t]:
        assert np.frombuffer(encode(text), "<u4").tolist() == library.encode(text, add_special_tokens=False).ids


def test_packing_restores_every_document(docs, texts, tokenizer):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(tokenizer)
    pieces = packing.pack_documents(docs, tokenizer, size=64, most_open=4).collect()
    by_doc, by_sequence = {}, {}
    for p in pieces:
        by_doc.setdefault(p.doc_id, []).append(p)
        by_sequence.setdefault(p.sequence_id, []).append(p)
    assert set(by_doc) == set(texts)
    for i, own in by_doc.items():
        ids = [*library.encode(texts[i] or "", add_special_tokens=False).ids, 2]
        own.sort(key=lambda p: p.piece)
        assert [p.start for p in own] == [0, *itertools.accumulate(p.length for p in own)][:-1]
        assert sum(p.length for p in own) == len(ids)
        assert all(p.length == 64 for p in own[1:])
        assert all(p.ids_crc32 == zlib.crc32(np.array(ids[p.start : p.start + p.length], "<u4").tobytes()) for p in own)
    for own in by_sequence.values():
        own.sort(key=lambda p: p.offset)
        assert [p.offset for p in own] == [0, *itertools.accumulate(p.length for p in own)][:-1]
        assert sum(p.length for p in own) <= 64


def test_best_fit_wastes_little():
    pick = random.Random(1)
    sizes = [pick.randint(1, 1024) for _ in range(20_000)]
    fit = packing.BestFit(1024, 256)
    used = len({fit.place(n)[0] for n in sizes})
    assert used <= 1.03 * sum(sizes) / 1024


def test_empty_tables(spark, tokenizer):
    docs = spark.createDataFrame([], DOCS)
    benchmark = spark.createDataFrame([], "item_id long, text string")
    assert substrings.remove_repeated(docs, work_folder(spark, "t")).count() == 0
    assert word_spans.remove_copied(docs, work_folder(spark, "t")).count() == 0
    assert jaccard.similar_groups(docs).count() == 0
    assert decontamination.find_contamination(docs, benchmark).count() == 0
    assert token_counts.count_tokens(docs, tokenizer, work_folder(spark, "t")).count() == 0
    assert packing.pack_documents(docs, tokenizer).count() == 0
