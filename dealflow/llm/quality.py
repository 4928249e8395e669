"""Document quality by the votes of similar labelled documents.

A document's terms describe how it is written, by triples of neighbouring character classes and words
repeated in a row, and what it says, by its words.  Term counts of a bounded sample of labelled documents give the weights of terms
and, by singular value decomposition, the latent-semantic space.  The labelled vectors are small and
go to every task, which compares each document with all of them.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StructField, StructType

from dealflow.llm.text_arrays import SPACED, limit_batches, mix, text_slices, words_of

#: Most labelled documents that the classifier learns from.
LABELLED_SAMPLE = 4000
#: Half of the terms are about writing, half are hashed words.
TERMS = 2048
_STYLE = TERMS // 2
WORDING = np.float32(0.5)
DIMENSIONS = 48
NEIGHBOURS = 25
#: Similarities are raised to this power as voting weights.
SHARPNESS = 8
_BLOCK = 512
#: Steps of the search for the latent dimensions, and how many are searched beyond those kept.
_ROUNDS = 6
_SPARE = 16

_CLASSES = np.zeros(256, np.int64)  # lower-case letters and all beyond ASCII
_CLASSES[0x41:0x5B] = 1
_CLASSES[0x30:0x3A] = 2
_MARKS = [b for b in range(128) if not chr(b).isalnum()]
_CLASSES[_MARKS] = np.arange(3, 3 + len(_MARKS))


def term_counts(texts: pa.Array) -> Iterator[np.ndarray]:
    """Counts of ``TERMS`` hashed terms for runs of texts, one row per text."""
    for _, data, offsets in text_slices(texts, most_texts=_BLOCK):
        n = len(offsets) - 1
        text = np.repeat(np.arange(n), np.diff(offsets))
        kinds = _CLASSES[data]
        triples = (kinds[:-2] * 97 + kinds[1:-1]) * 97 + kinds[2:]
        terms = (mix(triples.astype(np.uint64)) % np.uint64(_STYLE - 1)).astype(np.int64) + 1
        whole = text[:-2] == text[2:]
        words = words_of(data, offsets, SPACED, lower=True)
        again = np.flatnonzero((words.hashes[1:] == words.hashes[:-1]) & (words.text[1:] == words.text[:-1]))
        wording = _STYLE + (words.hashes % np.uint64(TERMS - _STYLE)).astype(np.int64)
        cells = np.concatenate([text[:-2][whole] * TERMS + terms[whole], np.repeat(words.text[again] * TERMS, 3), words.text * TERMS + wording])
        yield np.bincount(cells, minlength=n * TERMS).reshape(n, TERMS).astype(np.float32)


@dataclass
class Voters:
    """Labelled vectors of the latent-semantic space and the projection into it."""

    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    prior: float

    @classmethod
    def fit(cls, counts: np.ndarray, labels: np.ndarray) -> Voters:
        """Learn term weights and latent dimensions from the labelled documents' term counts."""
        idf = np.log((1 + len(counts)) / (1 + (counts > 0).sum(0))).astype(np.float32) + 1
        projection = idf[:, None] * _main_directions(_weighted(counts) * idf)
        return cls(projection, _unit(_weighted(counts) @ projection), labels.astype(np.float32), float(labels.mean()) if len(labels) else 0.5)

    def score(self, counts: np.ndarray) -> np.ndarray:
        """Similarity-weighted share of label 1 among each document's nearest labelled documents."""
        scores = np.full(len(counts), self.prior)
        if not len(self.vectors):
            return scores
        k = min(NEIGHBOURS, len(self.vectors))
        for at in range(0, len(counts), _BLOCK):
            cosines = _unit(_weighted(counts[at : at + _BLOCK]) @ self.projection) @ self.vectors.T
            near = np.argpartition(-cosines, k - 1, axis=1)[:, :k]
            weights = np.maximum(np.take_along_axis(cosines, near, 1), 0).astype(np.float64) ** SHARPNESS
            total = weights.sum(1)
            voted = total > 1e-9
            scores[at : at + _BLOCK][voted] = (weights * self.labels[near]).sum(1)[voted] / total[voted]
        return np.clip(scores, 0, 1)


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-12)


def _weighted(counts: np.ndarray) -> np.ndarray:
    """Damped counts, in which the wording weighs ``WORDING`` times as much as the writing."""
    damped = np.sqrt(counts)
    return np.concatenate([_unit(damped[:, :_STYLE]), WORDING * _unit(damped[:, _STYLE:])], 1)


def _main_directions(rows: np.ndarray) -> np.ndarray:
    """The ``DIMENSIONS`` right singular vectors of the largest singular values, by subspace iteration."""
    basis = np.random.default_rng(0).standard_normal((rows.shape[1], DIMENSIONS + _SPARE)).astype(np.float32)
    for _ in range(_ROUNDS):
        basis, _ = np.linalg.qr(rows.T @ (rows @ basis))
    _, _, turn = np.linalg.svd(rows @ basis, full_matrices=False)
    return basis @ turn[:DIMENSIONS].T


def held_out(id_col: str = "doc_id") -> Column:
    """The third of documents kept for testing: CRC-32 of the id as text leaves 1 modulo 3."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % 3 == 1


def fit_voters(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality") -> Voters:
    """Learn from at most ``LABELLED_SAMPLE`` labelled documents outside the held-out third, chosen by a hash of their ids."""
    sample = (
        labels.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull() & ~held_out(id_col))
        .groupBy(F.col(id_col).alias("_id"))
        .agg(F.max(label_col).cast("int").alias("label"))
        .orderBy(F.xxhash64("_id"), "_id")
        .limit(LABELLED_SAMPLE)
    )
    texts = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("text")).join(F.broadcast(sample), "_id").select("_id", "label", "text")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [row.tobytes() for part in term_counts(batch.column("text")) for row in part]
            yield pa.RecordBatch.from_arrays([batch.column("_id").cast(pa.string()), batch.column("label"), pa.array(rows, pa.binary())], ["id", "label", "counts"])

    found = texts.mapInArrow(count, "id string, label int, counts binary").toArrow().sort_by([("id", "ascending"), ("counts", "ascending")])
    # A document id can repeat; the bound holds for the rows learnt from, too.
    found = found.slice(0, LABELLED_SAMPLE)
    counts = np.frombuffer(b"".join(found["counts"].to_pylist()), np.float32).reshape(-1, TERMS)
    return Voters.fit(counts, found["label"].to_numpy())


def score_documents(docs: DataFrame, voters: Voters, keep: Sequence[str] = ("doc_id",), text_col: str = "text") -> DataFrame:
    """One row per document: the ``keep`` columns, ``score`` (0 to 1, higher is better) and ``predicted`` (1 from 0.5 on).

    Only the text counts, all of it.  A null or empty text, like any text without terms, gets the
    labelled documents' mean.  The new columns replace kept ones of the same name.
    """
    limit_batches(docs.sparkSession)
    kept = [c for c in keep if c not in ("score", "predicted")]
    rows = docs.select(F.struct(*kept).alias("row"), *([] if text_col in kept else [F.col(text_col).alias("text")]))
    sent = docs.sparkSession.sparkContext.broadcast(voters)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # A kept text travels once.
            texts = batch.column("row").field(text_col) if text_col in kept else batch.column("text")
            scores = np.concatenate([sent.value.score(part) for part in term_counts(texts)] or [np.zeros(0)])
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), pa.array(scores, pa.float64()), pa.array((scores >= 0.5).astype(np.int32))], ["row", "score", "predicted"]
            )

    schema = StructType([rows.schema["row"], StructField("score", DoubleType()), StructField("predicted", IntegerType())])
    return rows.mapInArrow(score, schema).select("row.*", "score", "predicted")
