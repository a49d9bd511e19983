"""Language-model scores of documents, learned from the corpus itself.

Two models score every text. The context-mixing model gives its log-probability
byte by byte. A word model with additive smoothing gives a plain baseline and
tells how many words are known at all.

Word counts cover every training document, so their number grows with the
corpus. Words that make up at least one in ``FREQUENT_SHARE`` of all tokens, of
which there cannot be more than that many, are sent to the tasks that read the
texts. The rest, a few rows per document, meets its counts in a join.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkrank.llm.context_mixing import BLOCK_BYTES, ContextCounts, add_scores, count_contexts, learn_weights, missing_contexts
from linkrank.llm.words import Texts, slices, split_words
from linkrank.session import store_rows

FREQUENT_SHARE = 1 << 20
#: One document in so many, those whose checksum leaves this remainder, is not learned from.
FOLDS, HELD_OUT = 5, 1
SMOOTHING = 0.5


def held_out(id_column: Column) -> Column:
    """Whether a document is kept out of the counts."""
    return F.coalesce(F.crc32(id_column.cast("string")) % FOLDS == HELD_OUT, F.lit(False))


def hashed_words(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The text number of each word, its code, and a 64-bit hash for each code."""
    words = split_words(texts, lower=True)
    codes, distinct = words.codes()
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, distinct.to_pylist()), np.uint64, len(distinct)).view(np.int64)
    return np.repeat(np.arange(len(words.first) - 1), np.diff(words.first)), codes, hashes


def word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each word occurs in each slice of a task's texts."""
    for _, texts in slices(batches, "text"):
        _, codes, hashes = hashed_words(texts)
        yield pa.RecordBatch.from_pydict({"word": hashes, "n": np.bincount(codes, minlength=len(hashes))})


@dataclass
class Learned:
    """What every task needs: the frequent contexts, the first weights, and the frequent words with their counts, sorted by hash."""

    contexts: ContextCounts
    weights: np.ndarray
    words: np.ndarray
    counts: np.ndarray


def scored_rows(shared):
    """The Arrow function that scores the words of texts, and lists the words and contexts whose counts are still to be joined.

    It also deals the texts into blocks; the first row of a slice lists the contexts for all of it.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        learned: Learned = shared.value
        task, read, last_block, asked = TaskContext.get().partitionId(), 0, None, np.zeros(0, np.int64)
        for rows, texts in slices(batches, "text"):
            n = rows.num_rows
            text, codes, hashes = hashed_words(texts)
            place = np.minimum(np.searchsorted(learned.words, hashes), max(0, len(learned.words) - 1))
            frequent = learned.words[place] == hashes if len(learned.words) else np.zeros(len(hashes), bool)
            logs = np.zeros(len(hashes))
            logs[frequent] = np.log10(learned.counts[place[frequent]] + SMOOTHING)
            known = frequent[codes]

            # One entry per text and rare word, in order of the texts.
            pairs, times = np.unique(text[~known] * max(1, len(hashes)) + codes[~known], return_counts=True)
            of_text, code = np.divmod(pairs, max(1, len(hashes)))
            bounds = np.searchsorted(of_text, np.arange(n + 1)).astype(np.int32)
            block = task << 32 | read // BLOCK_BYTES
            missing = missing_contexts(texts, learned.contexts)
            if block == last_block:
                # A block asks for each context once.
                missing = np.setdiff1d(missing, asked, assume_unique=True)
                asked = np.concatenate([asked, missing])
            else:
                last_block, asked = block, missing
            read += len(texts.data)
            yield pa.RecordBatch.from_pydict(
                {
                    "doc_id": rows.column("doc_id"),
                    "n_words": np.bincount(text, minlength=n),
                    "frequent_words": np.bincount(text[known], minlength=n),
                    "frequent_score": np.bincount(text, weights=logs[codes], minlength=n).astype(np.float64),
                    "text": rows.column("text"),
                    "block": np.full(n, block),
                    "missing": pa.ListArray.from_arrays(np.array([0] + [len(missing)] * n, np.int32), pa.array(missing)),
                    "rare": pa.ListArray.from_arrays(bounds, pa.array(hashes[code])),
                    "times": pa.ListArray.from_arrays(bounds, pa.array(times)),
                }
            )

    return run


def likelihood_scores(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Score every document: one row per input row.

    ``n_tokens`` counts the words, with ASCII capitals folded, and one end;
    ``n_known`` those seen in training, which held ``train_tokens`` in all.
    ``base_score`` is the word model's log10 probability and ``score`` that of
    the context-mixing model. ``held_out`` documents are scored but not learned
    from.

    A null text counts as empty: it has its end alone and a ``score`` of 0. A
    document with a null id is learned from. Repeated rows count and are scored
    one by one. An empty table stays empty.
    """
    texts = docs.select(
        F.col(id_column).cast("bigint").alias("doc_id"), F.coalesce(F.col(text_column).cast("string"), F.lit("")).alias("text")
    )
    training = texts.where(~held_out(F.col("doc_id")))
    counts = store_rows(
        training.select("text").mapInArrow(word_counts, "word bigint, n bigint").groupBy("word").agg(F.sum("n").alias("count"))
    )
    ends = training.count()
    n_counted, distinct = counts.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count("*")).first()
    total, vocabulary = n_counted + ends, distinct + (ends > 0)

    least = max(1, n_counted / FREQUENT_SHARE)
    frequent = counts.where(F.col("count") >= least).toArrow().sort_by("word")
    pairs, contexts, rare_contexts = count_contexts(training)
    learned = Learned(contexts, learn_weights(pairs), frequent["word"].to_numpy(), frequent["count"].to_numpy())
    shared = docs.sparkSession.sparkContext.broadcast(learned)
    schema = (
        "doc_id bigint, n_words bigint, frequent_words bigint, frequent_score double, text string, "
        "block bigint, missing array<bigint>, rare array<bigint>, times array<bigint>"
    )
    scored = store_rows(texts.mapInArrow(scored_rows(shared), schema).withColumn("row", F.monotonically_increasing_id()), "zstd")

    rare = scored.select("row", F.inline(F.arrays_zip("rare", "times")).alias("word", "times"))
    joined = rare.join(counts.where(F.col("count") < least), "word", "left")
    seen = F.coalesce("count", F.lit(0))
    sums = joined.groupBy("row").agg(
        F.sum(F.col("times") * F.log10(seen + SMOOTHING)).alias("rare_score"),
        F.sum(F.when(seen > 0, F.col("times")).otherwise(0)).alias("rare_known"),
    )
    tokens = F.col("n_words") + 1
    scale = float(np.log10(total + SMOOTHING * (vocabulary + 1)))
    words_score = F.col("frequent_score") + F.coalesce("rare_score", F.lit(0.0)) + float(np.log10(ends + SMOOTHING))
    mixed = add_scores(scored.drop("rare", "times"), rare_contexts, shared)
    return mixed.join(sums, "row", "left").select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        tokens.alias("n_tokens"),
        (F.col("frequent_words") + F.coalesce("rare_known", F.lit(0)) + int(ends > 0)).alias("n_known"),
        F.lit(total).cast("bigint").alias("train_tokens"),
        (words_score - tokens * scale).alias("base_score"),
        "score",
    )
