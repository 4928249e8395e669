"""Groups of documents with similar word shingles, by a blocked sparse matrix product.

Documents are rows and shingles are columns of an incidence matrix; the product of the matrix with
itself holds the overlap of every two documents.  Only few of its cells can reach the wanted
similarity.  The columns are cut into blocks, more than two similar documents can differ in, so such
documents agree on whole blocks.  Blocks of rare shingles are compared first, so that a passage which
many documents quote does not bring them together.  Rows that agree on a block form a candidate group,
and only their part of the product is computed, in dense pieces.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealflow.llm.graph import DisjointSets, components
from dealflow.llm.skew import attach
from dealflow.llm.text_arrays import SPACED, gram_hashes, limit_batches, mix, text_slices, words_of
from dealflow.session import work_folder

#: A group is cut into pieces of this many rows, or into ``FEW_PIECES`` larger ones, but never of more than ``MOST_ROWS``.
PIECE_ROWS = 256
FEW_PIECES = 8
MOST_ROWS = 4096
_COLUMNS = 4096
_HASH_BITS = 48
_LOW = np.uint64((1 << _HASH_BITS) - 1)
#: Sets are cut into one block more for every so many that they send.
SPARE_BLOCKS = 2
#: Counters of common shingles take a byte each, 4 MB in all.
_COUNTER_BITS = 22
_STRETCH = 1 << 16


def shingle_sets(texts: pa.Array, size: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Runs of texts as (first row, sorted distinct shingle hashes of all texts, bounds of each text's)."""
    for row, data, offsets in text_slices(texts):
        words = words_of(data, offsets, SPACED, lower=True)
        hashes = gram_hashes(words.hashes, size)
        own = words.text[: len(hashes)] == words.text[size - 1 : size - 1 + len(hashes)]
        text, hashes = words.text[: len(hashes)][own], hashes[own]
        counts = np.diff(words.bounds)
        for few in range(1, size):
            short = np.flatnonzero(counts == few)
            if len(short):
                whole = gram_hashes(words.hashes, few)[words.bounds[short]]
                text, hashes = np.concatenate([text, short]), np.concatenate([hashes, mix(whole + np.uint64(few))])
        keys = np.unique((text.astype(np.uint64) << np.uint64(_HASH_BITS)) | (hashes & _LOW))
        yield row, keys & _LOW, np.searchsorted(keys, np.arange(len(offsets), dtype=np.uint64) << np.uint64(_HASH_BITS))


def _sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(values), dtype=np.uint64)])
    return total[bounds[1:]] - total[bounds[:-1]]


def size_classes(threshold: tuple[int, int], most: int) -> np.ndarray:
    """Borders of set-size classes: sets as similar as the threshold are at most one class apart."""
    borders = [1]
    while borders[-1] <= most:
        borders.append(borders[-1] * threshold[1] // threshold[0] + 1)
    return np.array(borders, np.int64)


def block_signatures(hashes: np.ndarray, bounds: np.ndarray, threshold: tuple[int, int], levels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(set, signature) of column blocks of every set; similar sets share a signature.

    Two sets of which the smaller has ``s`` members differ in at most ``s * (1 - t) / t`` of them, and so in as
    many blocks.  Of two sets that are cut into the same blocks, each can therefore leave out all but one more
    than that, if both order blocks by the same rule.  Those without a rare shingle go last (see
    :func:`common_shingles`), before them those with few members: they would bring unlike sets together.
    """
    sizes = np.diff(bounds)
    borders = size_classes(threshold, int(sizes.max(initial=1)))
    own = np.searchsorted(borders, sizes, "right") - 1
    level = levels[hashes >> np.uint64(_HASH_BITS - _COUNTER_BITS)]
    owners, found = [], []
    for step in (0, 1):
        kind = own - step
        ok = (kind >= 0) & (sizes > 0)
        if step:
            ok &= sizes * threshold[0] <= (borders[np.maximum(own, 0)] - 1) * threshold[1]
        differ = np.where(ok, (borders[np.maximum(kind, 0) + 1] - 1) * (threshold[1] - threshold[0]) // threshold[0], 0)
        sets = np.flatnonzero(differ > 0)
        if not len(sets):
            continue
        sent = differ[sets] + 1
        blocks = sent + (sent + SPARE_BLOCKS - 1) // SPARE_BLOCKS
        first = np.concatenate([[0], np.cumsum(blocks)])
        member = np.repeat(np.arange(len(sets)), sizes[sets])
        at = np.arange(len(member)) - np.repeat(np.cumsum(sizes[sets]) - sizes[sets], sizes[sets]) + np.repeat(bounds[:-1][sets], sizes[sets])
        values = hashes[at]
        block = first[member] + ((values * blocks[member].astype(np.uint64)) >> np.uint64(_HASH_BITS)).astype(np.int64)
        filled = np.searchsorted(block, np.arange(first[-1] + 1))
        owner = np.repeat(np.arange(len(sets)), blocks)
        number = np.arange(first[-1]) - first[owner]
        signature = mix(_sums(values, filled) + mix((number + (blocks[owner] << 32)).astype(np.uint64)))
        members = np.diff(filled)
        rarest = np.full(len(members), 31, np.uint64)
        full = np.flatnonzero(members)
        rarest[full] = np.minimum.reduceat(level[at], filled[full])
        place = (rarest << np.uint64(59)) | ((31 - np.minimum(members, 31)).astype(np.uint64) << np.uint64(54)) | (signature >> np.uint64(10))
        order = np.lexsort((place, owner))
        order = order[number < sent[owner]]
        owners.append(sets[owner[order]])
        found.append(signature[order])
    if not owners:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    return np.concatenate(owners), np.concatenate(found)


def _stretches(total: np.ndarray) -> Iterator[pa.RecordBatch]:
    """A task's counts, one row per stretch of counters: those in use and their counts, or the counts of all."""
    for number, stretch in enumerate(np.minimum(total, 255).astype(np.uint8).reshape(-1, _STRETCH)):
        used = np.flatnonzero(stretch)
        if len(used):
            columns = (used.astype(np.uint16).tobytes(), stretch[used].tobytes()) if 3 * len(used) < _STRETCH else (b"", stretch.tobytes())
            yield pa.RecordBatch.from_arrays([pa.array([number]), *(pa.array([c], pa.binary()) for c in columns)], ["stretch", "used", "counts"])


def _add_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums of the tasks' counts, as the number of their binary digits; rows come sorted by stretch."""
    current, total = None, np.zeros(_STRETCH, np.int64)

    def done() -> pa.RecordBatch:
        digits = np.ceil(np.log2(total + 1)).astype(np.uint8)
        return pa.RecordBatch.from_arrays([pa.array([current], pa.int64()), pa.array([np.minimum(digits, 30).tobytes()])], ["stretch", "levels"])

    for batch in batches:
        for number, used, counts in zip(*(batch.column(c).to_pylist() for c in ("stretch", "used", "counts")), strict=True):
            if number != current:
                if current is not None:
                    yield done()
                current, total = number, np.zeros(_STRETCH, np.int64)
            total[np.frombuffer(used, np.uint16) if used else slice(None)] += np.frombuffer(counts, np.uint8)
    if current is not None:
        yield done()


def common_shingles(texts: DataFrame, size: int) -> np.ndarray:
    """How common shingles are: for each of a fixed number of counters, the binary digits of its count.

    Shingles share counters, so a count can be too high.  It only decides which blocks are preferred.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << _COUNTER_BITS, np.uint32)
        for batch in batches:
            for _, hashes, _ in shingle_sets(batch.column("text"), size):
                total += np.bincount((hashes >> np.uint64(_HASH_BITS - _COUNTER_BITS)).astype(np.int64), minlength=len(total)).astype(np.uint32)
        yield from _stretches(total)

    rows = texts.mapInArrow(count, "stretch long, used binary, counts binary").repartition("stretch").sortWithinPartitions("stretch")
    levels = np.zeros(((1 << _COUNTER_BITS) // _STRETCH, _STRETCH), np.uint8)
    for number, digits in rows.mapInArrow(_add_counts, "stretch long, levels binary").collect():
        levels[number] = np.frombuffer(digits, np.uint8)
    return levels.ravel()


def _nodes(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """A digest of each set; equal sets are one node."""
    return mix(_sums(hashes, bounds) + np.diff(bounds).astype(np.uint64)).view(np.int64)


def _describe(docs: DataFrame, size: int, folder: str) -> DataFrame:
    """Each document's set size and node (null for an empty set), stored in ``folder``."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, hashes, bounds in shingle_sets(batch.column("text"), size):
                sizes = np.diff(bounds)
                columns = [batch.column("id").slice(row, len(sizes)), pa.array(sizes), pa.array(_nodes(hashes, bounds), mask=sizes == 0)]
                yield pa.RecordBatch.from_arrays(columns, ["id", "n_shingles", "node"])

    docs.mapInArrow(describe, f"id {docs.schema['id'].dataType.simpleString()}, n_shingles long, node long").write.parquet(folder)
    return docs.sparkSession.read.parquet(folder)


def _pair_key(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return mix(mix(a.view(np.uint64)) + b.view(np.uint64)).view(np.int64)


def _signature_rows(texts: pa.Array, size: int, threshold: tuple[int, int], levels: np.ndarray) -> Iterator[pa.RecordBatch]:
    """(key, node) rows; nodes that share a signature within a slice send it once and are tied by keys of their own."""
    for _, hashes, bounds in shingle_sets(texts, size):
        owner, signatures = block_signatures(hashes, bounds, threshold, levels)
        keys, nodes = signatures.view(np.int64), _nodes(hashes, bounds)[owner]
        if len(keys):
            order = np.lexsort((nodes, keys))
            keys, nodes = keys[order], nodes[order]
            first = np.concatenate([[True], keys[1:] != keys[:-1]])
            leader = nodes[np.flatnonzero(first)[np.cumsum(first) - 1]]
            tied = np.unique(np.stack([leader, nodes], 1)[leader != nodes], axis=0)
            ties = _pair_key(*(np.ascontiguousarray(x) for x in tied.T))
            keys, nodes = np.concatenate([keys[first], ties, ties]), np.concatenate([nodes[first], tied[:, 0], tied[:, 1]])
        yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(nodes)], ["key", "node"])


def _neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links between nodes that follow each other under one key."""
    key, node = np.zeros(0, np.int64), np.zeros(0, np.int64)
    for batch in batches:
        keys = np.concatenate([key[-1:], batch.column("key").to_numpy()])
        nodes = np.concatenate([node[-1:], batch.column("node").to_numpy()])
        same = (keys[1:] == keys[:-1]) & (nodes[1:] != nodes[:-1])
        yield pa.RecordBatch.from_arrays([pa.array(nodes[:-1][same]), pa.array(nodes[1:][same])], ["a", "b"])
        key, node = keys, nodes


def product_links(sets: list[np.ndarray], nodes: list[int], threshold: tuple[int, int]) -> DisjointSets:
    """Sets whose intersection over union reaches the threshold, joined."""
    joined = DisjointSets()
    sizes = np.array([len(s) for s in sets], np.int64)
    rows = np.repeat(np.arange(len(sets)), sizes)
    names, columns, shared = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    # A shingle of one document alone adds to no overlap.
    kept = np.cumsum(shared > 1) - 1
    some = shared[columns] > 1
    rows, columns = rows[some], kept[columns[some]]
    overlap = np.zeros((len(sets), len(sets)), np.float32)
    order = np.argsort(columns, kind="stable")
    rows, columns = rows[order], columns[order]
    for at in range(0, int((shared > 1).sum()), _COLUMNS):
        low, high = np.searchsorted(columns, [at, at + _COLUMNS])
        block = np.zeros((len(sets), min(_COLUMNS, columns[high - 1] - at + 1)), np.float32)
        block[rows[low:high], columns[low:high] - at] = 1
        overlap += block @ block.T
    common = overlap.astype(np.int64)
    union = sizes[:, None] + sizes[None, :] - common
    for a, b in np.argwhere(np.triu(threshold[1] * common >= threshold[0] * union, 1)).tolist():
        joined.join(nodes[a], nodes[b])
    return joined


def similar_groups(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = 3,
    threshold: tuple[int, int] = (90, 100),
) -> DataFrame:
    """One row per document: the id, ``n_shingles`` and ``component_id``, the smallest id reachable by links.

    Ids are integers.  Words are separated by ASCII white space, A-Z lower-cased.  A document's set holds its distinct
    shingles, or all its words as one if it has fewer.  Two documents link when ``threshold`` (a
    fraction) or more of their union is shared.  Documents without words link with nothing.  A row
    with a null id has a null component and joins no others; rows that share an id stay apart
    unless their texts link.  Other columns of ``docs`` are ignored.

    Equal sets are one node from the start, known by a 64-bit digest.  A large group is compared in
    pieces of rows on several tasks; the work still grows with the square of a group of texts that
    differ from each other.
    """
    spark = docs.sparkSession
    limit_batches(spark)
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    described = _describe(source, shingle_words, work_folder(spark, "shingles"))
    keyed = described.where(F.col("id").isNotNull() & F.col("node").isNotNull())

    texts = source.where(F.col("id").isNotNull()).select("text")
    levels = spark.sparkContext.broadcast(common_shingles(texts, shingle_words))

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _signature_rows(batch.column("text"), shingle_words, threshold, levels.value)

    rows = texts.mapInArrow(sign, "key long, node long")
    near = rows.repartition("key").sortWithinPartitions("key", "node").mapInArrow(_neighbours, "a long, b long")
    candidates = components(near)
    sizes = candidates.groupBy("component").agg(F.count(F.lit(1)).alias("n"))
    pieces = F.greatest(F.least(F.lit(FEW_PIECES), F.ceil(F.col("n") / PIECE_ROWS)), F.ceil(F.col("n") / MOST_ROWS)).cast("int")
    first = keyed.groupBy("node").agg(F.min("id").cast("long").alias("first"), F.count(F.lit(1)).alias("copies"))
    candidates = attach(candidates.withColumn("key", F.col("component").cast("string")), sizes.select(F.col("component").cast("string").alias("key"), pieces.alias("pieces")), "key")
    wanted = candidates.join(first, "node").select("node", "first", "component", "pieces")

    def collect_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [hashes[bounds[i] : bounds[i + 1]] for _, hashes, bounds in shingle_sets(batch.column("text"), shingle_words) for i in range(len(bounds) - 1)]
            found = pa.array([int(mix(_sums(s, np.array([0, len(s)])) + np.uint64(len(s))).view(np.int64)[0]) for s in sets], pa.int64())
            # An id can repeat with another text.
            right = pa.compute.equal(found, batch.column("node"))
            out = [*(batch.column(c) for c in ("node", "first", "component", "pieces")), pa.array([s.tobytes() for s in sets], pa.binary())]
            yield pa.RecordBatch.from_arrays(out, ["node", "first", "component", "pieces", "members"]).filter(right)

    members = source.join(wanted, source["id"] == wanted["first"]).select("text", "node", "first", "component", "pieces")
    sets = members.mapInArrow(collect_sets, "node long, first long, component long, pieces int, members binary")
    piece = F.pmod(F.xxhash64("node"), F.col("pieces")).cast("int")
    pairs = sets.withColumn("piece", piece).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("pieces") - 1)))
    pairs = pairs.select("node", "first", "members", "pieces", "component", F.least("piece", "other").alias("low"), F.greatest("piece", "other").alias("high"))

    def multiply(group: pa.Table) -> pa.Table:
        members = dict(zip(group["node"].to_pylist(), zip(group["first"].to_pylist(), group["members"].to_pylist(), strict=True), strict=True))
        firsts, sets = zip(*members.values(), strict=True)
        ids, leaders = product_links([np.frombuffer(m, np.uint64) for m in sets], list(firsts), threshold).pointers()
        return pa.table({"first": pa.array(ids, pa.int64()), "leader": pa.array(leaders, pa.int64()), "pieces": pa.array([group["pieces"][0].as_py()] * len(ids), pa.int32())})

    links = pairs.groupBy("component", "low", "high").applyInArrow(multiply, "first long, leader long, pieces int").checkpoint()
    split = components(links.where("pieces > 1").select("first", "leader"))
    leaders = links.where("pieces = 1").select("first", "leader").unionByName(split.select(F.col("node").alias("first"), F.col("component").alias("leader")))
    # A set without links that occurs once leads itself and needs no lookup.
    named = first.join(leaders, "first", "left").where("copies > 1 or leader is not null")
    named = named.select(F.col("node").cast("string").alias("key"), F.coalesce("leader", "first").alias("component_id"))
    known = attach(described.select("id", "n_shingles", F.when(F.col("id").isNotNull(), F.col("node")).cast("string").alias("key")), named, "key")
    return known.select(F.col("id").alias(id_col), "n_shingles", F.coalesce("component_id", "id").alias("component_id"))
