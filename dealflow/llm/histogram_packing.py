"""Packing documents into fixed-length sequences, planned on the histogram of their lengths.

How full the sequences get depends only on how many documents have each length.  So the lengths are
placed on the histogram, longest first, each into the shortest sequences that have room; sequences with
the same contents are one pattern with a count.  The plan is as small for any corpus.  Documents then
find their place by their length and their rank among the documents of that length.

Sequences end up nearly full.  A few documents are loose: those longer than a sequence, which are cut
anyway, and one in ``LOOSE_EVERY`` others.  Their tokens are cut to fill what is left open.
"""

from __future__ import annotations

import heapq
import zlib
from bisect import bisect_right
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from dealflow.llm.tokenizing import TokenizerFile
from dealflow.session import work_folder

SEQUENCE_TOKENS = 2048
LOOSE_EVERY = 16
#: Loose tokens stand under this length in the histogram.
_LOOSE = 0
_RANKS = 1 << 44


@dataclass
class Plan:
    """Where the documents of each length go, and where the loose tokens go.

    A slot holds ``count`` documents of one ``length`` from ``rank`` on, at ``offset`` of as many sequences from
    ``sequence`` on.  A gap takes the loose tokens from ``token`` on: ``room`` of them at ``offset`` of each of
    ``count`` sequences.
    """

    size: int
    slots: list[tuple[int, int, int, int, int]] = field(default_factory=list)
    gaps: list[tuple[int, int, int, int, int]] = field(default_factory=list)
    sequences: int = 0

    def places(self, lengths: np.ndarray, ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sequence and offset of each document, given its length and its rank among those of that length."""
        length, rank, _, sequence, offset = np.array(sorted(self.slots), np.int64).reshape(-1, 5).T
        slot = np.searchsorted(length * _RANKS + rank, lengths * _RANKS + ranks, "right") - 1
        return sequence[slot] + ranks - rank[slot], offset[slot]

    def cuts(self, token: int, length: int) -> Iterator[tuple[int, int, int]]:
        """(length, sequence, offset) of the pieces of ``length`` loose tokens from ``token`` on."""
        at = bisect_right(self.gaps, token, key=lambda g: g[0]) - 1
        while length:
            first, room, count, sequence, offset = self.gaps[at]
            number, inside = divmod(token - first, room)
            if number == count:
                at += 1
                continue
            piece = min(length, room - inside)
            yield piece, sequence + number, offset + inside
            token, length = token + piece, length - piece


def shortest_pack_first(histogram: Mapping[int, int], size: int) -> Plan:
    """Place ``histogram`` (documents by length, loose tokens under 0) into sequences of ``size`` tokens."""
    plan = Plan(size)
    patterns: list[tuple[int, int, int]] = []  # tokens so far, first sequence, count of sequences

    def put(length: int, rank: int, count: int, sequence: int, offset: int) -> None:
        plan.slots.append((length, rank, count, sequence, offset))

    for length in sorted((n for n in histogram if n != _LOOSE), reverse=True):
        rank, left = 0, histogram[length]
        while left and patterns and patterns[0][0] + length <= size:
            filled, sequence, count = heapq.heappop(patterns)
            taken = min(left, count)
            put(length, rank, taken, sequence, filled)
            heapq.heappush(patterns, (filled + length, sequence, taken))
            if taken < count:
                heapq.heappush(patterns, (filled, sequence + taken, count - taken))
            rank, left = rank + taken, left - taken
        # No sequence has room, so each new one is the shortest until it is full.
        full, rest = divmod(left, size // length)
        for count, copies in ((full, size // length), (1, rest)):
            if count and copies:
                for copy in range(copies):
                    put(length, rank, count, plan.sequences, copy * length)
                    rank += count
                heapq.heappush(patterns, (copies * length, plan.sequences, count))
                plan.sequences += count
    _fill(plan, patterns, histogram.get(_LOOSE, 0))
    return plan


def _fill(plan: Plan, patterns: list[tuple[int, int, int]], loose: int) -> None:
    """Deal the loose tokens: smallest gaps first, then whole sequences, then sequences of a power of two."""
    token = 0

    def gap(room: int, count: int, sequence: int, offset: int) -> None:
        nonlocal token
        plan.gaps.append((token, room, count, sequence, offset))
        token += room * count

    # A sequence of a power of two needs no padding.
    for filled, sequence, count in sorted(patterns, key=lambda p: (p[0].bit_count() == 1, -p[0], p[1])):
        if filled < plan.size and token < loose:
            gap(plan.size - filled, count, sequence, filled)
    rest = max(0, loose - token)
    rooms = [(plan.size, rest // plan.size)] + [(1 << bit, 1) for bit in reversed(range(plan.size.bit_length())) if (rest % plan.size) >> bit & 1]
    for room, count in rooms:
        if count:
            gap(room, count, plan.sequences, 0)
            plan.sequences += count


_PIECE = "start long, length long, ids_crc32 long, doc_tokens long"


def _encoded(docs: DataFrame, file: TokenizerFile, end_id: int, size: int, loose_every: int) -> DataFrame:
    """Uncut pieces with their ``kind`` (the length, or loose) and what came before of that kind in the task (``before``)."""
    end = end_id.to_bytes(4, "little")
    id_type = docs.schema["_id"].dataType.simpleString()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, task, seen = file.encoder(), TaskContext.get().partitionId(), 0
        before = dict.fromkeys(range(size + 1), 0)
        for batch in batches:
            owners, out = [], []
            for row, text in enumerate(batch.column("text")):
                ids = encoder(text.as_py()) + end
                total = len(ids) // 4
                seen += 1
                for start in range(0, total, size):
                    own = ids[4 * start : 4 * (start + size)]
                    length = len(own) // 4
                    loose = length < size and (total > size or seen % loose_every == 0)
                    kind = _LOOSE if loose else length
                    owners.append(row)
                    out.append((start, length, zlib.crc32(own), total, own if loose else None, kind, task, before[kind]))
                    before[kind] += length if loose else 1
            columns = [pa.array(c, t) for c, t in zip(zip(*out, strict=True), [pa.int64()] * 4 + [pa.binary(), pa.int32(), pa.int32(), pa.int64()], strict=True)] if out else []
            if columns:
                names = ["_id", "start", "length", "ids_crc32", "doc_tokens", "ids", "kind", "task", "before"]
                yield pa.RecordBatch.from_arrays([batch.column("_id").take(pa.array(owners, pa.int64())), *columns], names)

    return docs.mapInArrow(encode, f"_id {id_type}, {_PIECE}, ids binary, kind int, task int, before long")


def pack_by_histogram(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int = 1,
    size: int = SEQUENCE_TOKENS,
    id_col: str = "doc_id",
    text_col: str = "text",
    loose_every: int = LOOSE_EVERY,
) -> DataFrame:
    """One row per piece: the id, ``start``, ``length``, ``ids_crc32``, ``doc_tokens``, ``sequence_id`` and ``offset``.

    A document is its ids and ``end_id``; a null or empty text is ``end_id`` alone.  Pieces fill a sequence
    from offset 0 without gaps.  Repeated rows are packed once each; other columns of ``docs`` are
    ignored.  Every sequence has ``size`` tokens or a power of two, unless the loose documents are too
    few to fill the others, as in a table of a few documents.
    """
    spark, folder = docs.sparkSession, work_folder(docs.sparkSession, "histogram-packing")
    source = docs.select(F.col(id_col).alias("_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    _encoded(source, TokenizerFile(tokenizer_path), end_id, size, loose_every).write.parquet(folder)
    pieces = spark.read.parquet(folder)

    amount = F.when(F.col("kind") == _LOOSE, F.col("length")).otherwise(F.lit(1))
    by_task = pieces.groupBy("kind", "task").agg(F.sum(amount).alias("n")).checkpoint()
    plan = shortest_pack_first({r.kind: r.n for r in by_task.groupBy("kind").agg(F.sum("n").alias("n")).collect()}, size)
    earlier = F.sum("n").over(Window.partitionBy("kind").orderBy("task")) - F.col("n")
    ranked = pieces.join(by_task.select("kind", "task", earlier.alias("earlier")), ["kind", "task"]).withColumn("rank", F.col("earlier") + F.col("before"))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            loose = pa.compute.equal(batch.column("kind"), _LOOSE)
            whole = batch.filter(pa.compute.invert(loose))
            names = ["_id", "start", "length", "ids_crc32", "doc_tokens"]
            if len(whole):
                where = plan.places(whole.column("length").to_numpy(), whole.column("rank").to_numpy())
                yield pa.RecordBatch.from_arrays([*(whole.column(c) for c in names), *map(pa.array, where)], [*names, "sequence_id", "offset"])
            cut, owners, out = batch.filter(loose), [], []
            for row, (ids, start, total, rank) in enumerate(zip(*(cut.column(c).to_pylist() for c in ("ids", "start", "doc_tokens", "rank")), strict=True)):
                at = 0
                for length, sequence, offset in plan.cuts(rank, len(ids) // 4):
                    owners.append(row)
                    out.append((start + at, length, zlib.crc32(ids[4 * at : 4 * (at + length)]), total, sequence, offset))
                    at += length
            if out:
                columns = [pa.array(c, pa.int64()) for c in zip(*out, strict=True)]
                yield pa.RecordBatch.from_arrays([cut.column("_id").take(pa.array(owners, pa.int64())), *columns], [*names, "sequence_id", "offset"])

    id_type = source.schema["_id"].dataType.simpleString()
    light = ranked.select("_id", "start", "length", "ids_crc32", "doc_tokens", "ids", "kind", "rank")
    return light.mapInArrow(place, f"_id {id_type}, {_PIECE}, sequence_id long, offset long").withColumnRenamed("_id", id_col)
