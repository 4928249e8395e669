"""Word and byte hashes of whole batches of texts as numpy arrays.

Texts of a batch are handled in slices of a few megabytes, so memory stays bounded by the slice or
by the longest text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

#: Bytes of text, and texts, handled at once.
SLICE_BYTES = 1 << 19
SLICE_TEXTS = 1 << 15

#: Bytes of rows that travel to Python at once, unless the session sets its own bound.
BATCH_BYTES = 8 << 20
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

_ODD = 0x9E3779B97F4A7C15
_rng = np.random.default_rng(20240229)
BYTE_CODES = _rng.integers(1, 2**63, (2, 256), dtype=np.uint64) | np.uint64(1)
_GRAM_CODES = _rng.integers(1, 2**63, 4096, dtype=np.uint64) | np.uint64(1)
_powers = {0: np.ones(1, np.uint64), 1: np.ones(1, np.uint64)}

WHITE_SPACE = np.zeros(256, bool)
WHITE_SPACE[[0x20, *range(0x09, 0x0E)]] = True
#: Longer words are hashed in pieces of this many bytes: a power sum alone maps some repetitive long words to one value.
_PIECE = 128
#: Bytes of words that white space separates.
SPACED = ~WHITE_SPACE
#: Bytes of words made of ASCII letters, digits and all other characters beyond ASCII.
ALPHANUMERIC = np.zeros(256, bool)
ALPHANUMERIC[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True
_LOWER = np.arange(256)
_LOWER[0x41:0x5B] += 32


def limit_batches(spark: SparkSession) -> None:
    """Bound the batches of texts that this session sends to Python from now on.

    Spark's own bound lets 10,000 long texts travel together, which an executor holds several times over.
    """
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, BATCH_BYTES)


def mix(h: np.ndarray) -> np.ndarray:
    """A one-to-one scrambling of 64-bit values, so that each bit depends on all others."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def power_table(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number and of its inverse modulo 2**64."""
    if len(_powers[0]) < n:
        for k, base in enumerate((_ODD, pow(_ODD, -1, 1 << 64))):
            steps = np.full(max(n, SLICE_BYTES + 1), base, np.uint64)
            steps[0] = 1
            _powers[k] = np.multiply.accumulate(steps)
    return _powers[0][:n], _powers[1][:n]


def text_slices(texts: pa.Array, most: int = SLICE_BYTES, most_texts: int = SLICE_TEXTS) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Runs of texts, or of binary values, as (first row, bytes, offsets of each one's start and the end); null is empty."""
    wide = texts.cast(pa.large_binary())
    wide = wide.fill_null(b"") if wide.null_count else wide
    if not len(texts):
        return
    _, where, data = wide.buffers()
    offsets = np.frombuffer(where, np.int64)[wide.offset : wide.offset + len(wide) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + most, "right")) - 1)
        end = min(end, row + most_texts)
        yield row, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


@dataclass
class Words:
    """Words of a slice: byte positions, the text each stands in, 64-bit hashes and where each text's words begin."""

    starts: np.ndarray
    ends: np.ndarray
    text: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray


def words_of(data: np.ndarray, offsets: np.ndarray, kind: np.ndarray, lower: bool, seed: int = 0) -> Words:
    """Maximal runs of ``kind`` bytes within each text, hashed after lower-casing A-Z if ``lower``."""
    inside = kind[data]
    before, after = np.zeros(len(data), bool), np.zeros(len(data), bool)
    before[1:], after[:-1] = inside[:-1], inside[1:]
    full = offsets[:-1] < offsets[1:]
    before[offsets[:-1][full]] = False
    after[offsets[1:][full] - 1] = False
    starts, ends = np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after) + 1
    bounds = np.searchsorted(starts, offsets)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(bounds))
    if not len(starts):
        return Words(starts, ends, text, np.zeros(0, np.uint64), bounds)
    codes = BYTE_CODES[seed][_LOWER] if lower else BYTE_CODES[seed]
    powers, inverse = power_table(len(data) + 1)
    values = np.zeros(len(data) + 1, np.uint64)
    np.multiply(codes[data], powers[:-1], out=values[:-1])
    edges = np.empty(2 * len(starts), np.int64)
    edges[::2], edges[1::2] = starts, ends
    hashes = mix(np.add.reduceat(values, edges)[::2] * inverse[starts])
    long = np.flatnonzero(ends - starts > _PIECE)
    if len(long):
        hashes[long] = _piecewise(values, inverse, starts[long], ends[long])
    return Words(starts, ends, text, hashes, bounds)


def _piecewise(values: np.ndarray, inverse: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of long words from the scrambled hashes of their pieces and the pieces' places."""
    count = -(-(ends - starts) // _PIECE)
    first = np.cumsum(count) - count
    number = np.arange(count.sum()) - np.repeat(first, count)
    at = np.repeat(starts, count) + number * _PIECE
    edges = np.empty(2 * len(at), np.int64)
    edges[::2], edges[1::2] = at, np.minimum(at + _PIECE, np.repeat(ends, count))
    pieces = mix(np.add.reduceat(values, edges)[::2] * inverse[at])
    return mix(np.add.reduceat(mix(pieces + number.astype(np.uint64) * np.uint64(_ODD)), first))


def gram_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of the ``size`` values from each position on; positions within ``size`` of the end are left out."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = np.zeros(n, np.uint64)
    for i in range(size):
        total += hashes[i : i + n] * _GRAM_CODES[i]
    return mix(total)


def sliding(values: np.ndarray, size: int, best: np.ufunc) -> np.ndarray:
    """``best`` (minimum or maximum) of the ``size`` values from each position on."""
    width = 1
    while width < size:
        step = min(width, size - width)
        values = best(values[:-step], values[step:]) if len(values) > step else values[:0]
        width += step
    return values
