"""Quality scores by nearest-neighbour voting on latent-semantic vectors.

Every text becomes counts of hashed terms: three-byte pieces of its characters
reduced to what they look like, its words, and words that repeat a recent one.
The weighted counts of labelled texts are decomposed into a few latent
dimensions, in which texts of like make lie close together. A document is
compared with all labelled vectors by exact cosine products, block by block, and
the labels of the nearest ones vote with their similarity.

The labelled vectors are a bounded sample, so the model is small enough to be
sent to every task; every document is scored from its whole text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkrank.llm.words import IS_SPACE, Texts, row_runs, split_words, text_bytes

#: The classifier is fitted on at most this many documents of each label.
MAX_SAMPLE = 2000
SHAPE_TERMS, WORD_TERMS, LAGS = 2048, 1024, 8
N_TERMS = SHAPE_TERMS + WORD_TERMS + LAGS
#: How much each kind of term weighs in a vector.
SHAPE_WEIGHT, WORD_WEIGHT, LAG_WEIGHT = 1.0, 0.3, 2.0
DIMENSIONS = 48
NEIGHBOURS = 15
#: Similarity counts to this power in a vote.
SHARPNESS = 8
#: Scores from here on are predicted to be of good quality.
ACCEPTED = 0.3
#: One document in so many, by checksum of its id, stays out of the fit to measure it.
FOLDS = 5
#: Rows compared with the labelled vectors at once.
BLOCK_ROWS = 1000


def byte_shapes() -> np.ndarray:
    """Bytes reduced to what they look like: capital, other letter, digit, white space, or themselves."""
    shape = np.arange(256)
    shape[97:123] = shape[128:] = ord("a")
    shape[65:91] = ord("A")
    shape[48:58] = ord("0")
    shape[IS_SPACE] = ord(" ")
    return shape


SHAPES = byte_shapes()


def counted(text: np.ndarray, term: np.ndarray, n_texts: int, n_terms: int) -> np.ndarray:
    return np.bincount(text * n_terms + term, minlength=n_texts * n_terms).reshape(n_texts, n_terms)


def term_weights(texts: Texts) -> np.ndarray:
    """One row per text: its terms, damped and scaled to unit length for each kind; no words give zeros."""
    n, offsets = len(texts.offsets) - 1, texts.offsets
    terms = np.zeros((n, N_TERMS), np.float32)
    words = split_words(texts, lower=True)
    if not len(words.starts):
        return terms
    shapes = SHAPES[texts.data]
    pieces = ((shapes[:-2] * 257 + shapes[1:-1]) * 257 + shapes[2:]) * 40503 % 65521 % SHAPE_TERMS
    of_byte = np.repeat(np.arange(n), np.diff(offsets))
    inside = of_byte[:-2] == of_byte[2:]
    terms[:, :SHAPE_TERMS] = counted(of_byte[:-2][inside], pieces[inside], n, SHAPE_TERMS)

    codes, distinct = words.codes()
    hashed = np.fromiter(map(xxhash.xxh32_intdigest, distinct.to_pylist()), np.int64, len(distinct)) % WORD_TERMS
    of_word = np.repeat(np.arange(n), np.diff(words.first))
    terms[:, SHAPE_TERMS:-LAGS] = counted(of_word, hashed[codes], n, WORD_TERMS)
    for kind, weight in ((slice(0, SHAPE_TERMS), SHAPE_WEIGHT), (slice(SHAPE_TERMS, -LAGS), WORD_WEIGHT)):
        part = np.log1p(terms[:, kind])
        terms[:, kind] = weight * part / np.maximum(np.linalg.norm(part, axis=1, keepdims=True), 1e-9)

    n_words = np.maximum(np.diff(words.first), 1)
    for lag in range(1, LAGS + 1):
        again = (codes[lag:] == codes[:-lag]) & (of_word[lag:] == of_word[:-lag])
        terms[:, lag - LAGS - 1] = LAG_WEIGHT * np.bincount(of_word[lag:][again], minlength=n) / n_words
    return terms


def unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


@dataclass
class Neighbours:
    """A fitted classifier: term weights to latent dimensions, and the labelled vectors in them."""

    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray

    @classmethod
    def fit(cls, terms: np.ndarray, labels: np.ndarray) -> Neighbours:
        """Decompose labelled texts by a randomised singular value decomposition with a fixed seed."""
        present = (terms > 0).sum(axis=0)
        rarity = (np.log((1 + len(terms)) / (1 + present)) + 0.2).astype(np.float32)
        rarity[-LAGS:] = 1
        weighted = terms * rarity
        start = np.random.default_rng(0).standard_normal((N_TERMS, 2 * DIMENSIONS)).astype(np.float32)
        basis = np.linalg.qr(weighted @ start)[0]
        for _ in range(2):
            basis = np.linalg.qr(weighted @ (weighted.T @ basis))[0]
        latent = np.linalg.svd(basis.T @ weighted, full_matrices=False)[2][:DIMENSIONS]
        projection = rarity[:, None] * latent.T
        return cls(projection, unit(terms @ projection), labels.astype(np.float32))

    def scores(self, terms: np.ndarray) -> np.ndarray:
        """The share of label 1 among the nearest neighbours' votes; texts without terms get its overall share."""
        prior = self.labels.mean() if len(self.labels) else 0.5
        if not len(self.labels):
            return np.full(len(terms), prior)
        similar = unit(terms @ self.projection) @ self.vectors.T
        k = min(NEIGHBOURS, len(self.labels))
        nearest = np.argpartition(-similar, k - 1, axis=1)[:, :k]
        votes = np.maximum(np.take_along_axis(similar, nearest, axis=1), 0).astype(np.float64) ** SHARPNESS
        total = votes.sum(axis=1)
        return np.where(total > 0, (votes * self.labels[nearest]).sum(axis=1) / np.maximum(total, 1e-300), prior)


def held_out(id_column: Column) -> Column:
    """Whether a document stays out of the fit."""
    return F.coalesce(F.crc32(id_column.cast("string")) % FOLDS == 0, F.lit(False))


def labelled_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The term weights of labelled texts, as bytes."""
    for batch in batches:
        column = batch.column("text")
        for row, last in row_runs(column, BLOCK_ROWS):
            terms = term_weights(text_bytes(column[row:last]))
            packed = pa.array([t.astype(np.float16).tobytes() for t in terms], pa.binary())
            yield pa.RecordBatch.from_pydict({"label": batch.column("label")[row:last], "terms": packed})


def fit_neighbours(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> Neighbours:
    """Fit on the documents that ``labels`` (``doc_id``, ``quality`` 0 or 1) marks, without the held-out ones.

    Of each label, ``MAX_SAMPLE`` documents are used, those with the smallest
    hashes of their ids. Null ids and labels are left out.
    """
    ranked = F.struct(F.xxhash64("doc_id").alias("rank"), "doc_id")
    usable = labels.where(F.col("doc_id").isNotNull() & F.col("quality").isin(0, 1) & ~held_out(F.col("doc_id")))
    known = usable.join(docs.select(F.col(id_column).alias("doc_id")), "doc_id", "left_semi")
    chosen = [
        known.where(F.col("quality") == label).select(ranked.alias("r"), "quality").distinct().orderBy("r").limit(MAX_SAMPLE)
        for label in (0, 1)
    ]
    sample = chosen[0].unionAll(chosen[1]).select(F.col("r.doc_id").alias("_labelled"), F.col("quality").cast("bigint").alias("label"))
    slim = docs.select(F.col(id_column).alias("_id"), F.col(text_column).cast("string").alias("text"))
    texts = slim.join(F.broadcast(sample), F.col("_id") == F.col("_labelled")).select("label", "text")
    rows = texts.mapInArrow(labelled_terms, "label bigint, terms binary").collect()
    rows.sort()
    terms = np.frombuffer(b"".join(row.terms for row in rows), np.float16).reshape(len(rows), N_TERMS).astype(np.float32)
    if not len(rows):
        return Neighbours(np.zeros((N_TERMS, 1), np.float32), np.zeros((0, 1), np.float32), np.zeros(0, np.float32))
    return Neighbours.fit(terms, np.array([row.label for row in rows]))


def quality_score(docs: DataFrame, model: Neighbours, text_column: str = "text") -> Column:
    """A column with the score, from 0 to 1, of each text of ``docs``."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        parts = [shared.value.scores(term_weights(text_bytes(texts[a:b]))) for a, b in row_runs(texts, BLOCK_ROWS)]
        return pa.array(np.concatenate([np.zeros(0), *parts]), pa.float64())

    return score(F.col(text_column).cast("string"))


def quality_scores(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Score every document: ``doc_id``, ``held_out``, ``score`` and ``predicted`` (1 from ``ACCEPTED`` on).

    A null or empty text gets the share of label 1 in the sample, and 0.5 if
    there are no labels at all. A null id is never held out. Repeated rows are
    scored one by one; ids and other columns have no part in a score.
    """
    model = fit_neighbours(docs, labels, id_column, text_column)
    scored = docs.select(
        F.col(id_column).alias("doc_id"), held_out(F.col(id_column)).alias("held_out"), quality_score(docs, model, text_column).alias("score")
    )
    return scored.withColumn("predicted", F.when(F.col("score") >= ACCEPTED, 1).otherwise(0))


def drop_poor_quality(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The rows of ``docs``, all columns kept, that are predicted to be of good quality."""
    model = fit_neighbours(docs, labels, id_column, text_column)
    return docs.where(quality_score(docs, model, text_column) >= ACCEPTED)
