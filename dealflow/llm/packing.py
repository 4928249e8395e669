"""Packing documents into fixed-length training sequences by bounded-space best fit.

Every task keeps a fixed number of open sequences, indexed by their free space in a bitset.  A piece
goes into the sequence it fills best; when too many are open, the fullest closes first.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealflow.llm.tokenizing import TokenizerFile

SEQUENCE_TOKENS = 1024
#: Open sequences of one task.
OPEN_SEQUENCES = 1024
_PIECES = "piece int, start long, length long, ids_crc32 long"


class BestFit:
    """Online best-fit packing with a bounded number of open bins."""

    def __init__(self, size: int, most_open: int, first_id: int = 0):
        self.size, self.most_open, self.next_id = size, most_open, first_id
        self.open = 0
        self.free = 0  # bit i is set when a bin with i free places is open
        self.bins: list[list[int]] = [[] for _ in range(size + 1)]

    def place(self, length: int) -> tuple[int, int]:
        """The bin of an item of 1 to ``size`` places, and the item's offset in it."""
        fitting = self.free >> length
        if fitting:
            space = length + (fitting & -fitting).bit_length() - 1
            bin_id = self._take(space)
        else:
            space, bin_id = self.size, self.next_id
            self.next_id += 1
        if space > length:
            self.bins[space - length].append(bin_id)
            self.free |= 1 << (space - length)
            self.open += 1
            if self.open > self.most_open:
                self._take((self.free & -self.free).bit_length() - 1)
        return bin_id, self.size - space

    def _take(self, space: int) -> int:
        bin_id = self.bins[space].pop()
        if not self.bins[space]:
            self.free ^= 1 << space
        self.open -= 1
        return bin_id


def cut_documents(docs: DataFrame, tokenizer_path: str, end_id: int, size: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each document's pieces of at most ``size`` ids, ``end_id`` closing the document; only the first piece may be shorter."""
    file = TokenizerFile(tokenizer_path)
    end = end_id.to_bytes(4, "little")
    source = docs.select(F.col(id_col).alias("_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = file.encoder()
        for batch in batches:
            rows, pieces, starts, lengths, sums = [], [], [], [], []
            for row, text in enumerate(batch.column("text")):
                ids = encode(text.as_py()) + end
                total = len(ids) // 4
                start, piece = 0, 0
                while start < total:
                    length = (total - start - 1) % size + 1
                    rows.append(row)
                    pieces.append(piece)
                    starts.append(start)
                    lengths.append(length)
                    sums.append(zlib.crc32(ids[4 * start : 4 * (start + length)]))
                    start, piece = start + length, piece + 1
            yield pa.RecordBatch.from_arrays(
                [batch.column("_id").take(pa.array(rows, pa.int64())), pa.array(pieces, pa.int32()), *(pa.array(x, pa.int64()) for x in (starts, lengths, sums))],
                ["_id", "piece", "start", "length", "ids_crc32"],
            )

    return source.mapInArrow(cut, f"_id {source.schema['_id'].dataType.simpleString()}, {_PIECES}")


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int = 2,
    size: int = SEQUENCE_TOKENS,
    most_open: int = OPEN_SEQUENCES,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """One row per piece: the id, ``piece``, ``start``, ``length``, ``ids_crc32``, ``sequence_id`` and ``offset``.

    A document is its ids and ``end_id``; a null or empty text is ``end_id`` alone.  Only documents
    longer than ``size`` are cut.  Pieces fill a sequence from offset 0 without gaps.  Repeated rows
    are packed once each; other columns of ``docs`` are ignored.
    """
    pieces = cut_documents(docs, tokenizer_path, end_id, size, id_col, text_col)
    # Pieces are light, so few large tasks pack them all; each leaves at most most_open sequences part-filled.
    spread = pieces.hint("rebalance").sortWithinPartitions(F.xxhash64("_id", "piece"), "_id", "piece", "ids_crc32")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fit = BestFit(size, most_open, TaskContext.get().partitionId() << 40)
        for batch in batches:
            places = [fit.place(n) for n in batch.column("length").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array([p[0] for p in places], pa.int64()), pa.array([p[1] for p in places], pa.int64())],
                [*batch.schema.names, "sequence_id", "offset"],
            )

    packed = spread.mapInArrow(pack, f"_id {pieces.schema['_id'].dataType.simpleString()}, {_PIECES}, sequence_id long, offset long")
    return packed.withColumnRenamed("_id", id_col)
