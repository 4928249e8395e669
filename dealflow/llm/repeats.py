"""Windows of a text that also occur earlier in the corpus, found without comparing every window.

Each window of a fixed length is named after the short gram in it that has the smallest hash.
Neighbouring windows mostly share that gram and form a cell, so a cell stands for many windows.
Equal windows have equal names wherever they occur, and no cell holds one window twice, hence:

- a cell whose whole content occurred before repeats in all its windows;
- a cell whose name no other content bears repeats in none;
- only in the few remaining cells must single windows be compared.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealflow.llm.text_arrays import limit_batches, mix, power_table, sliding, text_slices


_PLACE = np.uint64((1 << 30) - 1)


@dataclass
class Sequence:
    """Symbols of several texts in a row, with hashes of any range of them."""

    bounds: np.ndarray
    totals: np.ndarray

    @classmethod
    def of(cls, codes: np.ndarray, bounds: np.ndarray) -> Sequence:
        totals = np.zeros(len(codes) + 1, np.uint64)
        np.cumsum(codes * power_table(len(codes) + 1)[0][:-1], out=totals[1:])
        return cls(bounds, totals)

    def hashes(self, starts: np.ndarray | slice, ends: np.ndarray | slice) -> np.ndarray:
        """Hash of the symbols from each start up to each end."""
        return mix((self.totals[ends] - self.totals[starts]) * power_table(len(self.totals))[1][starts])


@dataclass
class Cells:
    """Runs of windows: text, first window (position in the text), number of windows, name and content."""

    text: np.ndarray
    first: np.ndarray
    count: np.ndarray
    name: np.ndarray
    content: np.ndarray


def cells_of(sequence: Sequence, window: int, gram: int, single: bool = False) -> Cells:
    """The cells of all texts that are at least one window long; with ``single``, one cell for every window."""
    n = len(sequence.totals) - 1
    none = np.zeros(0, np.int64)
    if n < window:
        return Cells(none, none, none, none, none)
    grams = sequence.hashes(slice(0, n - gram + 1), slice(gram, n + 1))
    # The place in the low bits makes the leftmost of equal grams the smallest.
    chosen = sliding((grams & ~_PLACE) | np.arange(len(grams), dtype=np.uint64), window - gram + 1, np.minimum)
    names = (chosen & _PLACE).view(np.int64)
    change = np.full(len(names) + 1, single)
    change[1:-1] |= names[1:] != names[:-1]
    lengths = np.diff(sequence.bounds)
    long = lengths >= window
    begin, end = sequence.bounds[:-1][long], sequence.bounds[1:][long] - window + 1
    marks = np.zeros(len(names) + 1, np.int8)
    np.add.at(marks, begin, 1)
    np.add.at(marks, end, -1)
    inside = np.cumsum(marks[:-1], dtype=np.int8) > 0
    change[begin] = change[end] = change[-1] = True
    starts = np.flatnonzero(change[:-1] & inside)
    edges = np.flatnonzero(change)
    ends = edges[np.searchsorted(edges, starts, "right")]
    text = np.searchsorted(sequence.bounds, starts, "right") - 1
    content = sequence.hashes(starts, ends + window - 1)
    return Cells(text, starts - sequence.bounds[text], ends - starts, grams[names[starts]].view(np.int64), (content + (ends - starts).astype(np.uint64)).view(np.int64))


@dataclass(frozen=True)
class Windows:
    """What counts as a repeated window.

    ``symbols`` turns the bytes and offsets of texts into (symbol hashes, bounds of each text, byte
    starts, byte ends).  ``grams`` are the gram lengths of successive rounds; the last is the window
    itself.  ``within`` says whether an earlier place in the same document counts too.
    """

    size: int
    grams: tuple[int, ...]
    within: bool
    symbols: Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]


_ROWS = "name long, content long, doc long, place long, sure boolean"
_MARKS = "doc long, place long, repeated boolean"
_MOST_COUNT = (1 << 16) - 1
#: Rows without an id come after all others.
NO_ID = (1 << 63) - 1


def text_tag(text: Column) -> Column:
    """Sixteen bits of a text's hash, which tell rows that share an id apart."""
    return F.pmod(F.xxhash64(text), F.lit(1 << 16)).cast("long")


def _pack(first: np.ndarray, count: np.ndarray, tag: np.ndarray) -> np.ndarray:
    return (first << 32) | (count << 16) | tag


def unpack(places: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First window, number of windows and text tag of packed places."""
    return places >> 32, (places >> 16) & _MOST_COUNT, places & 0xFFFF


def _cell_rows(windows: Windows, gram: int):
    """Cells of a batch; copies within the batch are settled there and only the first travels under its name."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            docs, tags, starts = (batch.column(c).to_numpy() for c in ("doc", "tag", "start"))
            parts = []
            for row, data, offsets in text_slices(batch.column("body"), 1 << 19):
                codes, bounds, _, _ = windows.symbols(data, offsets)
                cells = cells_of(Sequence.of(codes, bounds), windows.size, gram, single=gram == windows.size)
                for at in range(0, int(cells.count.max(initial=0)), _MOST_COUNT):
                    more = cells.count > at
                    text = cells.text[more] + row
                    place = _pack(cells.first[more] + starts[text] + at, np.minimum(cells.count[more] - at, _MOST_COUNT), tags[text])
                    parts.append((cells.name[more], cells.content[more], docs[text], place))
            if not parts:
                continue
            name, content, doc, place = (np.concatenate(x) for x in zip(*parts, strict=True))
            order = np.lexsort((place, doc, content))
            name, content, doc, place = name[order], content[order], doc[order], place[order]
            later = _later(name, content, doc, windows.within)[0]
            name[later] = mix((doc[later] ^ place[later]).view(np.uint64)).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (name, content, doc, place, later)], ["name", "content", "doc", "place", "sure"])

    return rows


def _later(name: np.ndarray, content: np.ndarray, doc: np.ndarray, within: bool) -> tuple[np.ndarray, np.ndarray]:
    """Of sorted cells: which repeat the first of equal content, and the number of each one's content run."""
    start = np.ones(len(name), bool)
    start[1:] = (content[1:] != content[:-1]) | (name[1:] != name[:-1])
    run = np.cumsum(start) - 1
    return (~start if within else doc != doc[np.flatnonzero(start)[run]]), run


def _judge(within: bool):
    """From sorted cells, those that repeat an earlier one, and those whose windows must still be compared."""

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [np.zeros(0, np.int64)] * 4
        bound = False  # whether another content of the held cells' name came before them

        def out(doc: np.ndarray, place: np.ndarray, repeated: np.ndarray) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(doc), pa.array(place), pa.array(repeated)], ["doc", "place", "repeated"])

        for batch in batches:
            sure = batch.column("sure").to_numpy(zero_copy_only=False)
            columns = [batch.column(c).to_numpy() for c in ("name", "content", "doc", "place")]
            yield out(columns[2][sure], columns[3][sure], sure[sure])
            if sure.all():
                continue
            name, content, doc, place = (np.concatenate([h, c[~sure]]) for h, c in zip(held, columns, strict=True))
            later, run = _later(name, content, doc, within)
            names = name[np.flatnonzero(np.r_[True, run[1:] != run[:-1]])]
            beside = np.zeros(len(names), bool)
            beside[1:] = names[1:] == names[:-1]
            beside[0] = bound
            before = beside.copy()
            beside[:-1] |= names[1:] == names[:-1]
            last = run == run[-1]
            told = later | (beside[run] & ~last)
            yield out(doc[told], place[told], later[told])
            open_ = last & ~later
            held, bound = [x[open_] for x in (name, content, doc, place)], bool(before[-1])
        if bound:
            yield out(held[2], held[3], np.zeros(len(held[2]), bool))

    return judge


def _regions(windows: Windows):
    """The parts of texts in which single windows must still be compared."""

    def regions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            docs, tags, starts, places = (batch.column(c) for c in ("doc", "tag", "start", "places"))
            found: list[tuple[int, int, int, bytes]] = []
            for row, data, offsets in text_slices(batch.column("body")):
                _, bounds, begin, end = windows.symbols(data, offsets)
                for i in range(len(offsets) - 1):
                    doc, tag, start = docs[row + i].as_py(), tags[row + i].as_py(), starts[row + i].as_py()
                    first, count, own = unpack(np.sort(np.asarray(places[row + i].values.to_numpy())))
                    inside = (own == tag) & (first >= start) & (first + count - start + windows.size - 1 <= bounds[i + 1] - bounds[i])
                    first, count = first[inside], count[inside]
                    if len(first):
                        cut = np.flatnonzero(first[1:] != first[:-1] + count[:-1]) + 1
                        lows, highs = first[np.r_[0, cut]], (first + count)[np.r_[cut - 1, len(first) - 1]]
                        for low, high in zip((lows - start + bounds[i]).tolist(), (highs - start + bounds[i]).tolist(), strict=True):
                            found.append((doc, tag, low - int(bounds[i]) + start, data[begin[low] : end[high + windows.size - 2]].tobytes()))
            columns = zip(*found, strict=True) if found else ([], [], [], [])
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.int64(), pa.binary()), strict=True)], ["doc", "tag", "start", "body"])

    return regions


def repeated_windows(docs: DataFrame, windows: Windows, folder: str) -> DataFrame:
    """``doc`` and ``places``: the packed runs of windows that occur earlier, for every document with any.

    ``docs`` has ``doc`` (a long that orders the documents), ``tag`` and ``text``.  Marks and regions are
    stored in ``folder``.  Rounds after the first work on the undecided regions alone.
    """
    spark = docs.sparkSession
    limit_batches(spark)
    regions = docs.select("doc", "tag", F.lit(0).cast("long").alias("start"), F.col("text").alias("body"))
    repeated = []
    for step, gram in enumerate(windows.grams):
        cells = regions.mapInArrow(_cell_rows(windows, gram), _ROWS)
        ordered = cells.repartition("name").sortWithinPartitions("name", "content", "doc", "place")
        ordered.mapInArrow(_judge(windows.within), _MARKS).write.parquet(f"{folder}/marks-{step}")
        marks = spark.read.schema(_MARKS).parquet(f"{folder}/marks-{step}")
        repeated.append(marks.where("repeated").select("doc", "place"))
        if gram != windows.size:
            open_ = marks.where("not repeated").groupBy("doc").agg(F.collect_list("place").alias("places"))
            regions.join(open_, "doc").mapInArrow(_regions(windows), "doc long, tag long, start long, body binary").write.parquet(f"{folder}/regions-{step}")
            regions = spark.read.schema("doc long, tag long, start long, body binary").parquet(f"{folder}/regions-{step}")
    return reduce(DataFrame.unionByName, repeated).groupBy("doc").agg(F.collect_list("place").alias("places"))


def covered(places: np.ndarray, tag: int, size: int, n: int) -> np.ndarray:
    """Which of a text's ``n`` symbols lie in one of the windows."""
    first, count, own = unpack(places)
    right = (own == tag) & (first + count + size - 1 <= n)
    edges = np.zeros(n + 1, np.int64)
    np.add.at(edges, first[right], 1)
    np.add.at(edges, (first + count + size - 1)[right], -1)
    return np.cumsum(edges[:-1]) > 0
