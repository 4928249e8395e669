"""URL rules, page archives, embeddings, quality scores and link components on small tables."""

from __future__ import annotations

import gzip
import hashlib
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from dealflow.llm import embeddings, graph, quality, url_rules, warc
from dealflow.llm.graph import components
from dealflow.llm.skew import attach
from dealflow.session import work_folder

RULES = [*url_rules.PAGE_RULES, ("a.example.net", "/en/x", "block"), ("a.example.net", "/", "allow"), ("de", "", "block")]


def plain_verdict(url: str | None) -> tuple[str, str, str | None, str]:
    host = path = ""
    if url and "://" in url:
        found = re.match(r"([^/?#]*)([^?#]*)", url.split("://", 1)[1], re.S)
        host, path = re.sub("[A-Z]", lambda m: m[0].lower(), found[1]), found[2]
    fitting = [(len(h + p), h + p, v) for h, p, v in RULES if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return (host, path, *max(fitting, default=(0, None, "allow"))[1:])


def test_url_rules_match_a_scan_of_all_rules(spark):
    hosts = ["net", "example.net", "EXAMPLE.net", "a.example.net", "b.a.example.net", "xexample.net", "example-net", "example.com", "w.example.com", "org", "x.org", "de", "a.de", "dé.de", "", "net.", "x.net:80"]
    paths = ["", "/", "/en/", "/en/x/1", "/en", "/de/2?u=/fr/", "/fr/#a", "?q=/en/", "/EN/"]
    urls = [f"http://{h}{p}" for h in hosts for p in paths] + [None, "", "no scheme", "http://", "x://y://net/", "http://a\nb.net/en/\n"]
    rows = [(i, u, "other") for i, u in enumerate([*urls, *urls[:5]])] + [(None, urls[0], "other")]
    pages = spark.createDataFrame(rows, "page_id long, url string, host string").repartition(6)
    judged = url_rules.judge_urls(pages, url_rules.rules_frame(spark, RULES)).collect()
    assert len(judged) == len(rows)
    wanted = {i: plain_verdict(u) for i, u, _ in rows}
    assert {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judged} == wanted


def test_url_rules_use_no_python_on_the_executors(spark):
    pages = spark.createDataFrame([(1, "http://a.net/")], "page_id long, url string")
    plan = url_rules.judge_urls(pages, url_rules.rules_frame(spark, RULES))._jdf.queryExecution().toString()
    assert "Python" not in plan and "Arrow" not in plan


def test_url_rules_without_rules_or_pages(spark):
    none = spark.createDataFrame([], "host string, path string, verdict string")
    pages = spark.createDataFrame([(1, "http://a.net/")], "page_id long, url string")
    assert [r.verdict for r in url_rules.judge_urls(pages, none, default="block").collect()] == ["block"]
    assert url_rules.judge_urls(pages.where("false"), url_rules.rules_frame(spark, RULES)).count() == 0


def test_archives_hold_every_page_once(spark):
    big = "é" * 800
    rows = [(1, "http://a/\r\nX: y", "small"), (2, None, "small"), (3, "u", big), (7, "u", big), (5, "u", big), (7, "again", big), (9, "u", None), (10, "u", ""), (11, "u", "\r\n\r\nWARC/1.1\r\n" * 200), (None, "u", big)]
    pages = spark.createDataFrame([(*r, "x") for r in rows], "page_id long, url string, html string, record_type string").repartition(4)
    folder = work_folder(spark, "archives")
    found = warc.archive_pages(pages, folder).collect()
    assert len(found) == len(rows)
    payload = {i: (h or "").encode() for i, _, h in rows}
    for row in found:
        body = payload[row.page_id]
        assert (row.payload_bytes, row.payload_digest) == (len(body), hashlib.sha1(body).hexdigest())
    kinds = sorted((str(r.page_id), r.record_type, r.refers_to) for r in found if r.payload_bytes == 1600)
    assert kinds == [("3", "revisit", 7), ("5", "revisit", 7), ("7", "response", None), ("7", "response", None), ("None", "revisit", 7)]
    assert all(r.record_type == "response" for r in found if r.payload_bytes != 1600)
    index = spark.read.parquet(f"{folder}/index")
    one = warc.read_records(index.where(F.col("url") == "again"), folder).collect()
    assert [(r.page_id, r.record_type) for r in one] == [("7", "response")]
    assert warc.archive_pages(pages.where("false"), work_folder(spark, "archives")).count() == 0


def test_pages_with_text_ids(spark):
    pages = spark.createDataFrame([("a1", "http://x/", "y" * 1200), ("b2", None, "y" * 1200), (None, "http://x/", "short")], "page_id string, url string, html string")
    found = warc.archive_pages(pages, work_folder(spark, "archives")).collect()
    assert sorted((str(r.page_id), r.record_type, r.refers_to) for r in found) == [("None", "response", None), ("a1", "revisit", "b2"), ("b2", "response", None)]


def test_records_hold_an_http_response():
    data = warc.record_bytes("7", "http://x/", b"<p>\r\n\r\n</p>", "d", None)
    head, answer, body = gzip.decompress(data).split(b"\r\n\r\n", 2)
    assert b"Content-Type: application/http; msgtype=response" in head
    assert answer.startswith(b"HTTP/1.1 200 OK\r\n") and answer.endswith(b"Content-Length: 11")
    assert f"Content-Length: {len(answer) + 4 + 11}".encode() in head
    assert body == b"<p>\r\n\r\n</p>\r\n\r\n"
    assert warc.parse_record(data)[1] == b"<p>\r\n\r\n</p>"


def test_neighbouring_records_share_a_read():
    rows = [("a", 0, 10), ("a", 10, 5), ("a", 40, 5), ("a", 10**6, 5), ("b", 10**6 + 5, 5)]
    assert [len(run) for run in warc._runs(rows)] == [3, 1, 1]


def clustered_vectors(n: int, size: int) -> np.ndarray:
    """Invented vectors, half of them close to others at cosines around the threshold."""
    rng = np.random.default_rng(5)
    centres = rng.standard_normal((n // 20, size))
    near = np.repeat(centres, 10, axis=0) + 0.24 * rng.standard_normal((n // 20 * 10, size))
    return np.concatenate([near, rng.standard_normal((n - len(near), size))]).astype(np.float32)


def test_embedding_links_find_nearly_all_pairs_and_no_false_ones(spark):
    vectors = clustered_vectors(2000, 32)
    rows = [(i, v.tolist(), 1) for i, v in enumerate(vectors)]
    found = {r.vec_id: r for r in embeddings.link_embeddings(spark.createDataFrame(rows, "vec_id long, embedding array<float>, kept int")).collect()}
    unit = vectors.astype(np.float64)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.9).sum(1) - 1
    counts = np.array([found[i].n_links for i in range(len(vectors))])
    assert (counts <= links).all()
    assert counts.sum() >= 0.9 * links.sum() > 0


def test_all_links_of_a_large_group_are_counted(spark):
    rng = np.random.default_rng(3)
    # Invented vectors: a group far larger than the window, and a few small ones.
    centres = np.repeat(rng.standard_normal((5, 16)), [4000, 3, 3, 2, 2], axis=0)
    vectors = (centres + 0.25 * rng.standard_normal(centres.shape)).astype(np.float32)
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<float>")
    found = {r.vec_id: r.n_links for r in embeddings.link_embeddings(table).collect()}
    unit = vectors / np.linalg.norm(vectors.astype(np.float64), axis=1, keepdims=True)
    assert [found[i] for i in range(len(vectors))] == ((unit @ unit.T >= 0.9).sum(1) - 1).tolist()


def test_neighbours_in_different_partitions_are_tied(spark):
    # Each vector links only with the next ones on the circle, so a gap at any border would split the chain.
    angles = np.arange(3000) * 0.002
    rows = [(0, 2, i, i, [float(np.cos(x)), float(np.sin(x))]) for i, x in enumerate(angles)]
    projected = spark.createDataFrame(rows, "step int, size int, code long, node long, embedding array<double>")
    coalesce = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(coalesce)
    spark.conf.set(coalesce, "false")
    try:
        found = components(embeddings.tie_neighbours(projected, 0.9999)).collect()
    finally:
        spark.conf.set(coalesce, before)
    assert len(found) == 3000 and {r.component for r in found} == {0}


def test_lone_pairs_are_found_among_crowded_vectors(spark, monkeypatch):
    rng = np.random.default_rng(8)
    # Invented vectors with a mean cosine of 0.7, and 300 partners at cosines of 0.90 to 0.92.
    crowd = np.sqrt(0.3 / 64) * rng.standard_normal((12_000, 64)) + np.sqrt(0.7 / 64)
    crowd /= np.linalg.norm(crowd, axis=1, keepdims=True)
    partners = np.concatenate([embeddings._partners(crowd[i : i + 1], 0.9001 + i / 15_000) for i in range(300)])
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(np.concatenate([crowd, partners]))], "vec_id long, embedding array<double>").repartition(8)
    spread = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(rng.standard_normal((12_000, 64)))], "node long, embedding array<double>")
    with monkeypatch.context() as patch:
        patch.setattr(embeddings, "LEAST_PASSES", 1)
        assert embeddings.passes_needed(spread, 12_000, 0.9) < embeddings.passes_needed(table.withColumnRenamed("vec_id", "node"), 12_300, 0.9)
    found = {r.vec_id: r.component_id for r in embeddings.link_embeddings(table).collect()}
    assert sum(found[12_000 + i] == found[i] for i in range(300)) >= 285


def test_odd_embeddings(spark):
    one = [1.0, 2.0, 3.0]
    rows = [(5, one), (3, one), (4, [2.0, 4.0, 6.0]), (1, [0.0, 0.0, 0.0]), (2, None), (6, [1.0, None, 3.0]), (7, [1.0, float("nan"), 3.0]), (8, [float("inf"), 1.0, 1.0]), (9, []), (10, [1.0, 2.0]), (None, one), (3, one), (11, [1e-30, 2e-30, 3e-30])]
    found = embeddings.link_embeddings(spark.createDataFrame(rows, "vec_id long, embedding array<float>")).collect()
    assert sorted((str(r.vec_id), r.n_links, r.component_id, r.kept) for r in found) == sorted(
        [("5", 5, 3, False), ("3", 5, 3, True), ("3", 5, 3, True), ("4", 5, 3, False), ("None", 5, 3, False), ("11", 5, 3, False)]
        + [(str(i), 0, i, True) for i in (1, 2, 6, 7, 8, 9, 10)]
    )
    assert embeddings.link_embeddings(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0


def test_quality_on_held_out_documents(spark):
    pick = random.Random(2)
    # Invented prose; the poor half carries marks after every word.
    rows = []
    for i in range(400):
        words = ["".join(pick.choices("abcdefgh", k=5)) for _ in range(60)]
        good = i % 3 > 0
        rows.append((i, " ".join(words) if good else "### ".join(words), int(good)))
    table = spark.createDataFrame([*rows, (1000, None, None), (1001, "", None)], "doc_id long, text string, quality int")
    voters = quality.fit_voters(table.withColumn("score", F.lit("x")), table.select("doc_id", "quality"))
    scored = {r.doc_id: r for r in quality.score_documents(table.withColumn("score", F.lit("x")), voters, keep=["doc_id", "score"]).withColumn("held_out", quality.held_out()).collect()}
    tested = [(scored[i].predicted, label) for i, _, label in rows if scored[i].held_out]
    assert len(tested) > 80 and sum(a == b for a, b in tested) >= 0.95 * len(tested)
    assert scored[1000].score == scored[1001].score == pytest.approx(voters.prior)
    nothing = quality.fit_voters(table.where("false"), table.select("doc_id", "quality").where("false"))
    assert {r.score for r in quality.score_documents(table, nothing).collect()} == {0.5}


def test_quality_can_depend_on_wording_alone():
    pick = random.Random(6)
    # Invented words of one length: both kinds of text are written alike and share most of their words.
    words = ["".join(pick.choices("abcdefghijklmnop", k=6)) for _ in range(1000)]
    labels = np.array([pick.randrange(2) for _ in range(900)])
    texts = [" ".join(pick.choice(words[:100] if label else words[100:200]) if pick.random() < 0.3 else pick.choice(words[200:]) for _ in range(100)) for label in labels]
    counts = np.concatenate(list(quality.term_counts(pa.array(texts))))
    voters = quality.Voters.fit(counts[:600], labels[:600])
    assert ((voters.score(counts[600:]) >= 0.5) == labels[600:]).mean() > 0.9


@pytest.mark.parametrize("task_links", [40, 250_000])
def test_components_match_a_plain_search(spark, monkeypatch, task_links):
    monkeypatch.setattr(graph, "TASK_LINKS", task_links)
    pick = random.Random(4)
    chain = [(i, i + 1) for i in range(100, 400)]
    hub = [(1000, 1000 + i) for i in range(1, 300)]
    links = chain + hub + [(pick.randrange(2000, 2600), pick.randrange(2000, 2600)) for _ in range(350)] + [(7, 7), (8, None), (-5, 100)]
    pick.shuffle(links)
    names = {x: x for pair in links for x in pair if None not in pair and pair[0] != pair[1]}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            if a is not None and b is not None and a != b and names[a] != names[b]:
                names[a] = names[b] = min(names[a], names[b])
                changed = True
    found = components(spark.createDataFrame(links, "a long, b long").repartition(12))
    assert {r.node: r.component for r in found.collect()} == names
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_attach_spreads_hot_keys_and_keeps_every_row(spark):
    rows = spark.range(5000).select("id", F.when(F.col("id") < 3000, "hot").when(F.col("id") < 3010, None).otherwise(F.col("id").cast("string")).alias("key"))
    table = spark.createDataFrame([("hot", 1), ("4000", 2), ("never", 3)], "key string, value int")
    found = attach(rows, table, "key")
    assert found.count() == 5000
    assert {r.value: r["count"] for r in found.groupBy("value").count().collect()} == {1: 3000, 2: 1, None: 1999}
