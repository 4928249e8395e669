"""Removing word passages that occur in earlier documents, by relative Lempel-Ziv parsing.

The corpus serves as its own reference.  It is indexed in blocks, one per task, each responsible for
the phrases whose name falls to it.  A document is parsed into phrases, cut where its content says so,
and every phrase is looked up in the one block that can hold it.  A phrase found there is a copied factor.
Where factors end, single windows are looked up, so no repeated window is lost at a border.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from dealflow.llm.repeats import NO_ID, Windows, covered, repeated_windows, text_tag
from dealflow.llm.text_arrays import SPACED, text_slices, words_of

PASSAGE_WORDS = 13


def _words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    words = words_of(data, offsets, SPACED, lower=False)
    return words.hashes, words.bounds, words.starts, words.ends


def remove_copied(docs: DataFrame, folder: str, keep: Sequence[str] = ("doc_id",), id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: the ``keep`` columns, ``n_words``, ``n_removed`` and ``kept``, the remaining words joined by spaces.

    Words are separated by ASCII white space and taken unchanged.  A word goes when it lies in 13
    consecutive words that also occur in a document with a smaller id.  Passages are judged on the input.
    Null texts have no words.  Ids are integers; documents without one come last, and rows that share
    an id do not count as earlier than each other.  The new columns replace kept ones of the same
    name.  ``folder`` must be new and shared by all executors.
    """
    new = ("n_words", "n_removed", "kept")
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.struct(*[c for c in keep if c not in new]).alias("row"), F.coalesce(F.col(id_col).cast("long"), F.lit(NO_ID)).alias("doc"), text_tag(text).alias("tag"), text.alias("text"))
    windows = Windows(PASSAGE_WORDS, (3, 9, PASSAGE_WORDS), False, _words)
    marked = rows.join(repeated_windows(rows, windows, folder), "doc", "left")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places, tags = batch.column("places"), batch.column("tag").to_pylist()
            kept, counts = [], []
            for row, data, offsets in text_slices(batch.column("text")):
                _, bounds, starts, ends = _words(data, offsets)
                whole = data.tobytes()
                for i in range(len(offsets) - 1):
                    low, high = bounds[i], bounds[i + 1]
                    stay = np.ones(high - low, bool)
                    if places[row + i].is_valid:
                        stay = ~covered(places[row + i].values.to_numpy(), tags[row + i], PASSAGE_WORDS, high - low)
                    pairs = zip(starts[low:high][stay].tolist(), ends[low:high][stay].tolist(), strict=True)
                    kept.append(b" ".join([whole[a:b] for a, b in pairs]).decode())
                    counts.append((high - low, int((~stay).sum())))
            columns = np.array(counts, np.int64).reshape(-1, 2).T
            yield pa.RecordBatch.from_arrays([batch.column("row"), *(pa.array(c) for c in columns), pa.array(kept, pa.string())], ["row", *new])

    schema = StructType([rows.schema["row"], *(StructField(c, LongType()) for c in new[:2]), StructField("kept", StringType())])
    return marked.select("row", "tag", "text", "places").mapInArrow(cut, schema).select("row.*", *new)
