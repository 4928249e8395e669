"""Removing byte strings that occur earlier in the corpus, by sorting suffixes.

A suffix that shares its first 100 bytes with an earlier one stands next to it when all are sorted.
Sorting every suffix would move a hundred bytes for each byte of text, so suffixes are first screened
in runs (see ``repeats``).  Runs sort by hashes of their content, over all tasks, and only suffixes
that stay undecided are sorted one by one.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from dealflow.llm.repeats import NO_ID, Windows, covered, repeated_windows, text_tag
from dealflow.llm.text_arrays import BYTE_CODES, text_slices

SUBSTRING_BYTES = 100


def _bytes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    places = np.arange(len(data) + 1)
    return BYTE_CODES[0][data], offsets, places[:-1], places[1:]


def remove_repeated(docs: DataFrame, folder: str, keep: Sequence[str] = ("doc_id",), id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: the ``keep`` columns, ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept``, the remaining bytes.

    A byte goes when it lies in a string of 100 bytes that also starts earlier: in a document with a
    smaller id, or further left in the same one.  Strings are judged on the input and never cross
    documents.  ``n_spans`` counts the maximal removed runs.  Null texts are empty.  Ids are integers;
    documents without one come last, and rows that share an id count as one place in the order.
    The new columns replace kept ones of the same name.  ``folder`` must be new and shared by all executors.
    """
    new = ("n_bytes", "n_removed", "n_spans", "kept")
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.struct(*[c for c in keep if c not in new]).alias("row"), F.coalesce(F.col(id_col).cast("long"), F.lit(NO_ID)).alias("doc"), text_tag(text).alias("tag"), text.alias("text"))
    windows = Windows(SUBSTRING_BYTES, (16, 72, SUBSTRING_BYTES), True, _bytes)
    marked = rows.join(repeated_windows(rows, windows, folder), "doc", "left")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places, tags = batch.column("places"), batch.column("tag").to_pylist()
            kept, counts = [], []
            for row, data, offsets in text_slices(batch.column("text")):
                for i in range(len(offsets) - 1):
                    body = data[offsets[i] : offsets[i + 1]]
                    if places[row + i].is_valid:
                        gone = covered(places[row + i].values.to_numpy(), tags[row + i], SUBSTRING_BYTES, len(body))
                        counts.append((len(body), int(gone.sum()), int((gone & ~np.r_[False, gone[:-1]]).sum())))
                        kept.append(body[~gone].tobytes())
                    else:
                        counts.append((len(body), 0, 0))
                        kept.append(body.tobytes())
            columns = np.array(counts, np.int64).reshape(-1, 3).T
            yield pa.RecordBatch.from_arrays([batch.column("row"), *(pa.array(c) for c in columns), pa.array(kept, pa.binary())], ["row", *new])

    schema = StructType([rows.schema["row"], *(StructField(c, LongType()) for c in new[:3]), StructField("kept", BinaryType())])
    return marked.select("row", "tag", "text", "places").mapInArrow(cut, schema).select("row.*", *new)
