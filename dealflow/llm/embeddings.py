"""Near-duplicate embeddings, found by sorting on random projections.

A pass writes down on which side of random planes each vector lies and sorts the vectors by that bit
string.  Similar vectors share a long beginning and come to stand close together, so each vector is
compared with a bounded number of followers.  Pairs found in any pass are united to groups.

Larger and more crowded tables take more passes: trial pairs show how many bring lone pairs together.  Links are
then counted by comparing all vectors of a group with each other, in pieces on several tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealflow.llm.graph import components
from dealflow.llm.skew import attach
from dealflow.session import checkpoint_root

#: Share of trial pairs just at the threshold that the passes bring together.
RECALL = 0.99
LEAST_PASSES = 20
#: The search for the number of passes ends here, whatever the share.
MOST_PASSES = 480
#: Vectors looked at to choose trial pairs, and the number of pairs.
SAMPLE = 4000
PROBES = 400
_TRIAL = 32
#: Followers each vector is compared with in a pass.
WINDOW = 256
#: A group is cut into pieces of this many vectors, or into ``FEW_PIECES`` larger ones, but never of more than ``MOST_ROWS``.
PIECE_ROWS = 256
FEW_PIECES = 8
MOST_ROWS = 8192
_BITS = 62
_BLOCK = 1024


def _vectors(column: pa.Array) -> list[np.ndarray]:
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return np.split(values, np.cumsum(column.value_lengths().to_numpy())[:-1]) if len(column) else []


def _unit(vectors: np.ndarray) -> np.ndarray:
    # Scaling by the largest component first keeps the norm finite and above zero.
    vectors = vectors / np.abs(vectors).max(1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _codes(vectors: np.ndarray, step: int) -> np.ndarray:
    """The sides of a pass's random planes on which vectors lie, as numbers."""
    size = vectors.shape[1]
    planes = np.random.default_rng((size, step)).standard_normal((size, _BITS))
    return (vectors @ planes > 0) @ (1 << np.arange(_BITS - 1, -1, -1, dtype=np.int64))


def _partners(vectors: np.ndarray, threshold: float) -> np.ndarray:
    """For each unit vector another one at exactly the threshold, in a random direction."""
    noise = np.random.default_rng(1).standard_normal(vectors.shape)
    noise -= (noise * vectors).sum(1, keepdims=True) * vectors
    return threshold * vectors + np.sqrt(1 - threshold**2) * noise / np.maximum(np.linalg.norm(noise, axis=1, keepdims=True), 1e-12)


def passes_needed(vectors: DataFrame, count: int, threshold: float) -> int:
    """Passes after which ``RECALL`` of the lone pairs at the threshold have met among these ``count`` vectors.

    A sample of vectors gets invented partners at exactly the threshold.  The table's vectors that would
    stand between the two are counted in every pass, so crowded tables take more passes than
    spread ones.  Sampled vectors with more than ``WINDOW`` links of their own are left out: their group
    has many members that a partner can meet.  Vectors of the most frequent length decide.
    """
    found = vectors.select("node", "embedding").orderBy("node").limit(SAMPLE).toArrow()
    lists = _vectors(found["embedding"].combine_chunks()) if count > WINDOW else []
    if not lists:
        return LEAST_PASSES
    size = int(np.bincount([len(v) for v in lists]).argmax())
    sample = _unit(np.stack([v for v in lists if len(v) == size]))
    links = ((sample @ sample.T >= threshold).sum(1) - 1) * count / len(lists)
    probes = sample[links <= WINDOW][:PROBES]
    partners, met = _partners(probes, threshold), np.zeros(len(probes), bool)
    if not len(probes):
        return LEAST_PASSES
    for first in range(0, MOST_PASSES, _TRIAL):
        steps = range(first, min(first + _TRIAL, MOST_PASSES))
        ends = np.sort([[_codes(probes, step), _codes(partners, step)] for step in steps], axis=1)

        def count_between(batches: Iterator[pa.RecordBatch], steps: range = steps, ends: np.ndarray = ends) -> Iterator[pa.RecordBatch]:
            total = np.zeros((len(steps), ends.shape[2]), np.int64)
            for batch in batches:
                own = [v for v in _vectors(batch.column("embedding")) if len(v) == size]
                for at, step in enumerate(steps if own else ()):
                    codes = np.sort(_codes(np.stack(own), step))
                    low, high = ends[at]
                    total[at] += np.maximum(np.searchsorted(codes, high, "left") - np.searchsorted(codes, low, "right"), 0)
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["at", "n"])

        counts = vectors.select("embedding").mapInArrow(count_between, "at long, n long").groupBy("at").agg(F.sum("n").alias("n")).toArrow()
        between = np.zeros((len(steps), len(probes)), np.int64)
        between.flat[counts["at"].to_numpy()] = counts["n"].to_numpy()
        for step, near in zip(steps, between < WINDOW, strict=True):
            met |= near
            if met.mean() >= RECALL:
                return max(LEAST_PASSES, step + 1)
    return MOST_PASSES


def _project(passes: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """One row per vector and pass, with the pass's bit string as a number."""
        for batch in batches:
            vectors = _vectors(batch.column("embedding"))
            sizes = np.array([len(v) for v in vectors], np.int64)
            for size in np.unique(sizes).tolist():
                rows = np.flatnonzero(sizes == size)
                stacked = np.stack([vectors[i] for i in rows])
                part = batch.take(pa.array(rows))
                for step in range(passes):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([step] * len(rows), pa.int32()), pa.array([size] * len(rows), pa.int32()), pa.array(_codes(stacked, step)), part.column("node"), part.column("embedding")],
                        ["step", "size", "code", "node", "embedding"],
                    )

    return project


def _leaders(a: np.ndarray, b: np.ndarray, count: int) -> np.ndarray:
    """For each of ``count`` numbers the smallest one reachable by the links between ``a`` and ``b``."""
    leaders = np.arange(count)
    while len(open_links := np.flatnonzero(leaders[a] != leaders[b])):
        x, y = leaders[a[open_links]], leaders[b[open_links]]
        np.minimum.at(leaders, np.maximum(x, y), np.minimum(x, y))
        while (leaders != (further := leaders[leaders])).any():
            leaders = further
    return leaders


def _compare(threshold: float) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Links that tie sorted vectors at most ``WINDOW`` places apart whose cosine reaches the threshold."""
        tail: tuple[np.ndarray, np.ndarray] | None = None
        kind = None
        for batch in batches:
            groups = np.stack([batch.column("step").to_numpy(), batch.column("size").to_numpy()], 1)
            edges = [0, *(np.flatnonzero((groups[1:] != groups[:-1]).any(1)) + 1).tolist(), len(groups)]
            nodes, vectors = batch.column("node").to_numpy(), _vectors(batch.column("embedding"))
            for low, high in zip(edges[:-1], edges[1:], strict=True):
                if low == high:
                    continue
                own, names = _unit(np.stack(vectors[low:high])), nodes[low:high]
                if tail is not None and kind == tuple(groups[low]):
                    own, names = np.concatenate([tail[0], own]), np.concatenate([tail[1], names])
                for at in range(0, len(own), _BLOCK):
                    near = own[at : at + _BLOCK] @ own[at : at + _BLOCK + WINDOW].T >= threshold
                    a, b = np.nonzero(near)
                    ahead = (b > a) & (b - a <= WINDOW)
                    # One link per vector ties a group as well as all its pairs do.
                    leaders = _leaders(a[ahead], b[ahead], near.shape[1])
                    led = np.flatnonzero(leaders != np.arange(len(leaders)))
                    a, b = names[at + leaders[led]], names[at + led]
                    yield pa.RecordBatch.from_arrays([pa.array(np.minimum(a, b)), pa.array(np.maximum(a, b))], ["a", "b"])
                tail, kind = (own[-WINDOW:], names[-WINDOW:]), tuple(groups[low])

    return compare


def _compare_with_ends(threshold: float) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The links of a partition, then its first and last ``WINDOW`` rows, each row once."""
        first, last, seen = [], [], 0

        def watched() -> Iterator[pa.RecordBatch]:
            nonlocal first, last, seen
            for batch in batches:
                head = batch.slice(0, max(0, WINDOW - seen))
                seen += len(batch)
                first.append(head)
                last.append(batch.slice(len(head)))
                while sum(map(len, last[1:])) >= WINDOW:
                    last.pop(0)
                yield batch

        for links in _compare(threshold)(watched()):
            empty = [pa.nulls(len(links), field.type) for field in first[0].schema]
            yield pa.RecordBatch.from_arrays([*links.columns, *empty], [*links.schema.names, *first[0].schema.names])
        surplus = max(0, sum(map(len, last)) - WINDOW)
        for batch in [*first, *(x.slice(surplus if i == 0 else 0) for i, x in enumerate(last))]:
            none = pa.nulls(len(batch), pa.int64())
            yield pa.RecordBatch.from_arrays([none, none, *batch.columns], ["a", "b", *batch.schema.names])

    return compare


def tie_neighbours(projected: DataFrame, threshold: float) -> DataFrame:
    """Links ``a`` and ``b`` that tie vectors at most ``WINDOW`` places apart in a pass, also across partitions."""
    checkpoint_root(projected.sparkSession)
    order = ["step", "size", "code", "node"]
    ordered = projected.select(*order, "embedding").repartitionByRange(*order).sortWithinPartitions(*order)
    kind = projected.schema["embedding"].dataType.simpleString()
    found = ordered.mapInArrow(_compare_with_ends(threshold), f"a long, b long, step int, size int, code long, node long, embedding {kind}").checkpoint()
    # Rows near a border keep their order, and those between them that are left out only bring them closer.
    ends = found.where("node is not null").select(*order, "embedding").repartition("step", "size").sortWithinPartitions(*order)
    return found.where("a is not null").select("a", "b").unionByName(ends.mapInArrow(_compare(threshold), "a long, b long"))


def _count_links(threshold: float) -> Callable[[pa.Table], pa.Table]:
    def count_links(rows: pa.Table) -> pa.Table:
        """For each vector of two pieces, the rows in the other piece that hold a vector of its group it links with."""
        rows = rows.combine_chunks()
        piece, group, copies = (rows[c].to_numpy() for c in ("piece", "component", "copies"))
        vectors = _unit(np.stack(_vectors(pa.concat_arrays(rows["embedding"].chunks))))
        low, high = rows["low"][0].as_py(), rows["high"][0].as_py()
        left, right = np.flatnonzero(piece == low), np.flatnonzero(piece == high)
        others, ahead = np.zeros(len(piece)), vectors[right].T
        for at in range(0, len(left), _BLOCK):
            own = left[at : at + _BLOCK]
            near = (vectors[own] @ ahead >= threshold) & (group[own][:, None] == group[right]) & (own[:, None] != right)
            others[own] += near @ copies[right].astype(np.float64)
            if low != high:
                others[right] += copies[own].astype(np.float64) @ near
        return pa.table({"node": rows["node"], "others": pa.array(others.astype(np.int64))})

    return count_links


def link_embeddings(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", threshold: float = 0.9) -> DataFrame:
    """One row per vector: the id, ``n_links``, ``component_id`` and ``kept``.

    ``n_links`` counts the other vectors of the component with a cosine of ``threshold`` or more,
    ``component_id`` is the smallest id reachable by links, and ``kept`` marks the vector with that id.
    Null and zero vectors, and those with null or non-finite components, link with nothing; nor do
    vectors of different length.  Equal vectors are compared as one and linked to each other.  A row
    with a null id has no component of its own.  Other columns are ignored.

    No pair below the threshold is linked.  A pair above it is missed when no pass brings it
    within the window and no other links connect it; ``RECALL`` states how many lone pairs are found
    unless the table is so crowded that ``MOST_PASSES`` do not reach it.
    Within a component every pair is compared, so the work grows with the square of its size.
    """
    value = F.col(vector_col).cast("array<double>")
    finite = F.forall(F.col("v"), lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.col("v").isNotNull() & finite & F.exists(F.col("v"), lambda x: x != 0)
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("embedding"), value.alias("v"))
    rows = rows.select("id", "embedding", F.when(usable, F.xxhash64("v")).alias("node"))
    known = rows.where("node is not null")
    distinct = known.groupBy("node").agg(F.first("embedding").alias("embedding"))
    copies = known.groupBy("node").agg(F.count(F.lit(1)).alias("copies"), F.min("id").alias("first"))
    kind, count = rows.schema["embedding"].dataType.simpleString(), copies.count()
    projected = distinct.mapInArrow(_project(passes_needed(distinct, count, threshold)), f"step int, size int, code long, node long, embedding {kind}")
    groups = components(tie_neighbours(projected, threshold))

    sizes = groups.groupBy("component").agg(F.count(F.lit(1)).alias("n"))
    pieces = F.greatest(F.least(F.lit(FEW_PIECES), F.ceil(F.col("n") / PIECE_ROWS)), F.ceil(F.col("n") / MOST_ROWS)).cast("int")
    cut = attach(groups.withColumn("key", F.col("component").cast("string")), sizes.select(F.col("component").cast("string").alias("key"), pieces.alias("pieces")), "key")
    members = distinct.join(cut.drop("key"), "node").join(copies.select("node", "copies"), "node").withColumn("piece", F.pmod(F.xxhash64("node"), "pieces").cast("int"))
    # Small groups share a task's call.
    place = F.when(F.col("pieces") == 1, F.pmod(F.xxhash64("component"), F.lit(count // _BLOCK + 1))).otherwise(F.col("component"))
    cells = members.select("*", place.alias("place"), F.size("embedding").alias("size"), F.explode(F.sequence(F.lit(0), F.col("pieces") - 1)).alias("other"))
    cells = cells.select("place", "size", F.least("piece", "other").alias("low"), F.greatest("piece", "other").alias("high"), "piece", "component", "node", "copies", "embedding")
    linked = cells.groupBy("place", "size", "low", "high").applyInArrow(_count_links(threshold), "node long, others long").groupBy("node").agg(F.sum("others").alias("others"))
    led = copies.join(groups, "node", "left").join(linked, "node", "left").withColumn("leader", F.coalesce("component", "node").cast("string"))
    lowest = led.groupBy("leader").agg(F.min("first").alias("component_id"))
    named = attach(led.select("node", "leader", (F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias("n_links")), lowest, "leader")
    found = attach(rows.select("id", F.col("node").cast("string").alias("key")), named.select(F.col("node").cast("string").alias("key"), "n_links", "component_id"), "key")
    component = F.coalesce("component_id", "id")
    return found.select(F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), F.coalesce(F.col("id") == component, F.lit(False)).alias("kept"))
