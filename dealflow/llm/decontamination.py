"""Benchmark passages in training documents, found by winnowing.

From every run of consecutive word n-grams as long as a window allows, the smallest hash is kept as a
fingerprint.  A window shared by a document and a benchmark item has the same smallest hash in both,
so joining fingerprints misses none.  Each hit is then extended to whole windows.

Both sides are fingerprinted in tasks and joined by a shuffle.  A bitmap of fixed size, built from the
benchmark's fingerprints, keeps nearly all others out of the shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from dealflow.llm.skew import attach
from dealflow.llm.text_arrays import ALPHANUMERIC, Words, gram_hashes, limit_batches, sliding, text_slices, words_of
from dealflow.session import work_folder

WINDOW_WORDS = 13
GRAM_WORDS = 5
#: The bitmap of benchmark fingerprints takes 4 MB; more fingerprints than bits only make it less selective.
BITMAP_BITS = 25


def windows_of(words: Words, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First words, hashes and fingerprints of all windows of ``size`` words; a short one is its own fingerprint."""
    hashes = gram_hashes(words.hashes, size)
    prints = hashes
    if size == WINDOW_WORDS:
        prints = sliding(gram_hashes(words.hashes, GRAM_WORDS), WINDOW_WORDS - GRAM_WORDS + 1, np.minimum)
    starts = np.flatnonzero(words.text[: len(hashes)] == words.text[size - 1 : size - 1 + len(hashes)])
    return starts, hashes[starts], prints[starts]


def _item_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Windows of benchmark items: 13 words each, or all words of an item that has fewer."""
    for batch in batches:
        for row, data, offsets in text_slices(batch.column("text")):
            words = words_of(data, offsets, ALPHANUMERIC, lower=True)
            own = np.minimum(np.diff(words.bounds), WINDOW_WORDS)
            for size in np.unique(own[own > 0]).tolist():
                starts, hashes, prints = windows_of(words, size)
                text = words.text[starts]
                right = own[text] == size
                items = batch.column("item").take(pa.array(text[right] + row))
                columns = [pa.array([size] * len(items), pa.int32()), pa.array(prints[right].view(np.int64)), pa.array(hashes[right].view(np.int64)), items]
                yield pa.RecordBatch.from_arrays(columns, ["size", "print", "window", "item"])


def print_bitmap(windows: DataFrame) -> np.ndarray:
    """A bitmap with the bit of every fingerprint set, in words of 64 bits."""
    place = F.shiftright(F.col("print").bitwiseAND(F.lit((1 << BITMAP_BITS) - 1)), 6)
    bits = windows.select(place.alias("at"), F.expr("shiftleft(1L, cast(print & 63 as int))").alias("bit"))
    found = bits.groupBy("at").agg(F.bit_or("bit").alias("bits")).toArrow()
    bitmap = np.zeros(1 << (BITMAP_BITS - 6), np.uint64)
    bitmap[found["at"].to_numpy()] = found["bits"].to_numpy().astype(np.int64).view(np.uint64)
    return bitmap


def likely_prints(words: Words, size: int, bitmap: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Windows whose fingerprints the bitmap lets through: first words, hashes, fingerprints, and where runs with one fingerprint begin."""
    starts, hashes, prints = windows_of(words, size)
    place = prints & np.uint64(64 * len(bitmap) - 1)
    likely = np.flatnonzero((bitmap[place >> np.uint64(6)] >> (place & np.uint64(63))) & np.uint64(1))
    starts, hashes, prints = starts[likely], hashes[likely], prints[likely]
    text = words.text[starts]
    new = (starts[1:] != starts[:-1] + 1) | (prints[1:] != prints[:-1]) | (text[1:] != text[:-1])
    return starts, hashes, prints, np.flatnonzero(np.concatenate([np.ones(min(1, len(starts)), bool), new]))


def _document_prints(sizes: Sequence[int], bitmap: Callable[[], np.ndarray]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """One row per likely fingerprint, with the consecutive windows it stands for."""
        for batch in batches:
            for row, data, offsets in text_slices(batch.column("text")):
                words = words_of(data, offsets, ALPHANUMERIC, lower=True)
                for size in sizes:
                    starts, hashes, prints, first = likely_prints(words, size, bitmap())
                    text = words.text[starts[first]]
                    columns = [
                        batch.column("digest").take(pa.array(text + row)),
                        pa.array([size] * len(first), pa.int32()),
                        pa.array(prints[first].view(np.int64)),
                        pa.array(starts[first] - words.bounds[text], pa.int64()),
                        pa.ListArray.from_arrays(pa.array(np.append(first, len(starts)), pa.int32()), pa.array(hashes.view(np.int64))),
                    ]
                    yield pa.RecordBatch.from_arrays(columns, ["digest", "size", "print", "start", "windows"])

    return find


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts = [np.diff(words_of(data, offsets, ALPHANUMERIC, lower=True).bounds) for _, data, offsets in text_slices(batch.column("text"))]
        n_words = np.concatenate(counts) if counts else np.zeros(0, np.int64)
        yield pa.RecordBatch.from_arrays([batch.column("row"), batch.column("digest"), pa.array(n_words, pa.int64())], ["row", "digest", "n_words"])


def _covered(spans: str) -> Column:
    """Number of words inside any of the (first word, size) spans."""
    nothing = F.struct(F.lit(0).cast("long").alias("hit"), F.lit(0).cast("long").alias("end"))

    def add(so_far: Column, span: Column) -> Column:
        end = span["start"] + span["size"]
        more = F.greatest(F.lit(0).cast("long"), end - F.greatest(so_far["end"], span["start"]))
        return F.struct((so_far["hit"] + more).alias("hit"), F.greatest(so_far["end"], end).alias("end"))

    return F.aggregate(F.array_sort(spans), nothing, add, lambda so_far: so_far["hit"])


def _contaminated_texts(texts: DataFrame, items: DataFrame) -> DataFrame:
    """Digest, ``n_hit`` and sorted ``items`` of every text that holds a window of an item."""
    spark = texts.sparkSession
    folder = work_folder(spark, "benchmark-windows")
    items.mapInArrow(_item_windows, "size int, print long, window long, item string").write.parquet(f"{folder}/items")
    windows = spark.read.parquet(f"{folder}/items")
    sizes = sorted(r.size for r in windows.select("size").distinct().collect())
    bitmap = spark.sparkContext.broadcast(print_bitmap(windows))
    prints = texts.mapInArrow(_document_prints(sizes, lambda: bitmap.value), "digest string, size int, print long, start long, windows array<long>")
    prints.write.parquet(f"{folder}/documents")

    # A text that fills a third of the documents sends its fingerprints once.
    sent = spark.read.parquet(f"{folder}/documents").distinct().withColumn("key", F.concat_ws(" ", "size", "print"))
    known = windows.select(F.concat_ws(" ", "size", "print").alias("key"), F.lit(True).alias("known")).distinct()
    met = attach(sent, known, "key").where("known").select("digest", "size", "start", F.posexplode("windows").alias("step", "window"))
    hits = met.select("digest", "size", (F.col("start") + F.col("step")).alias("start"), F.concat_ws(" ", "size", "window").alias("key"))
    named = windows.groupBy(F.concat_ws(" ", "size", "window").alias("key")).agg(F.array_sort(F.collect_set("item")).alias("items"))
    found = attach(hits, named, "key").where("items is not null")
    spans = F.collect_set(F.struct("start", F.col("size").cast("long").alias("size")))
    return found.groupBy("digest").agg(spans.alias("spans"), F.collect_set("items").alias("items")).select(
        "digest", _covered("spans").alias("n_hit"), F.array_sort(F.array_distinct(F.flatten("items"))).alias("items")
    )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    keep: Sequence[str] = ("doc_id",),
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """One row per document: the ``keep`` columns, ``n_words``, ``n_hit``, ``n_items``, ``items_sha256`` and ``contaminated``.

    Words are runs of ASCII letters and digits and of characters beyond ASCII, A-Z lower-cased.
    13 consecutive words of an item are a window, or all its words if it has fewer.  A document word
    inside an occurrence of any window is hit.  A document is contaminated when at least one word
    in twenty is.  Null texts have no words; items with a null id or text are ignored, and items that
    share an id count once.  The new columns replace kept ones of the same name.
    """
    limit_batches(docs.sparkSession)
    new = ("n_words", "n_hit", "n_items", "items_sha256", "contaminated")
    digest = F.sha2(F.coalesce(F.col(text_col), F.lit("")), 256).alias("digest")
    items = benchmark.where(F.col(item_id_col).isNotNull() & F.col(item_text_col).isNotNull()).select(
        F.col(item_id_col).cast("string").alias("item"), F.col(item_text_col).alias("text")
    )
    found = _contaminated_texts(docs.select(digest, F.col(text_col).alias("text")), items)
    rows = docs.select(F.struct(*[c for c in keep if c not in new]).alias("row"), digest, F.col(text_col).alias("text"))
    schema = StructType([rows.schema["row"], StructField("digest", StringType()), StructField("n_words", LongType())])
    marked = attach(rows.mapInArrow(_count_words, schema), found, "digest")
    n_hit, items_hit = F.coalesce("n_hit", F.lit(0)), F.coalesce("items", F.array().cast("array<string>"))
    return marked.select(
        "row.*", "n_words", n_hit.cast("long").alias("n_hit"), F.size(items_hit).cast("long").alias("n_items"), F.sha2(F.array_join(items_hit, ","), 256).alias("items_sha256")
    ).withColumn("contaminated", (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words")))
