"""Ranked search for texts by their words, with short posting lists summed first.

A term is a run of ASCII letters and digits and of characters beyond ASCII. The
queries' terms are looked up in an index of all documents, which is built once and
kept in blocks of a few thousand documents. A block has the posting list of every
term, in order of documents, and is searched by one task in two ways at once:

* The short lists of a query are summed into accumulators, term by term. From then on
  they count as one more list, whose bound is the highest accumulator.
* The long lists and that one are read document by document. Lists whose bounds
  together don't reach the score of the twentieth document so far name no new
  document. They are only looked into for documents that can still get there.

Each task keeps its best documents from block to block, and the best of all tasks
are ranked at the end. All scores are whole numbers.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkrank.llm.words import hash_words, slices, text_bytes
from linkrank.session import store_rows

TOP = 20
#: Bytes that end a term: ASCII other than letters and digits.
BREAKS = np.array([byte < 128 and not chr(byte).isalnum() for byte in range(256)])
#: An index block is closed at this many documents or bytes of text.
BLOCK_DOCS, BLOCK_BYTES = 1 << 13, 1 << 24
#: Bytes of text handled at once.
SLICE_BYTES = 1 << 20
#: Lists with at most this share of a block's documents are summed into accumulators.
SHORT_SHARE = 1 / 32
#: Bytes of query texts that are searched for together.
BATCH_BYTES = 8 << 20

Postings = tuple[np.ndarray, np.ndarray]


@dataclass
class Queries:
    """The terms of some queries as numbers into their common vocabulary of term hashes."""

    ids: list
    vocabulary: np.ndarray
    terms: list[np.ndarray]
    repeats: list[np.ndarray]

    @classmethod
    def from_texts(cls, texts: dict[object, set[str]]) -> Queries:
        hashes = [hash_words(text_bytes(pa.array(sorted(found))), BREAKS)[0] for found in texts.values()]
        vocabulary = np.unique(np.concatenate([np.zeros(0, np.uint64), *hashes]))
        counted = [np.unique(np.searchsorted(vocabulary, one), return_counts=True) for one in hashes]
        return cls(list(texts), vocabulary, [terms for terms, _ in counted], [n for _, n in counted])


@dataclass
class BlockBuilder:
    """Collects the postings of some documents for one row of the index."""

    n_terms: int
    doc_ids: list[pa.Array] = field(default_factory=list)
    lengths: list[np.ndarray] = field(default_factory=list)
    postings: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = field(default_factory=list)
    n_docs: int = 0
    n_bytes: int = 0

    def add(self, doc_ids: pa.Array, hashes: np.ndarray, first: np.ndarray, vocabulary: np.ndarray) -> None:
        found = np.minimum(np.searchsorted(vocabulary, hashes), max(0, len(vocabulary) - 1))
        known = np.flatnonzero(vocabulary[found] == hashes) if len(vocabulary) else np.zeros(0, np.int64)
        docs = np.searchsorted(first, known, side="right") - 1
        keys, counts = np.unique(found[known] * len(doc_ids) + docs, return_counts=True)
        terms, docs = np.divmod(keys, max(1, len(doc_ids)))
        self.postings.append((terms, docs + self.n_docs, counts))
        self.doc_ids.append(doc_ids)
        self.lengths.append(np.diff(first))
        self.n_docs += len(doc_ids)

    def row(self) -> pa.RecordBatch:
        terms, docs, counts = (np.concatenate(part) for part in zip(*self.postings, strict=True))
        order = np.argsort(terms, kind="stable")
        columns = {
            "doc_ids": pa.concat_arrays(self.doc_ids),
            "lengths": pa.array(np.concatenate(self.lengths), pa.int64()),
            "sizes": pa.array(np.bincount(terms, minlength=self.n_terms), pa.int64()),
            "docs": pa.array(docs[order], pa.int32()),
            "counts": pa.array(counts[order], pa.int32()),
        }
        return pa.RecordBatch.from_arrays(
            [pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values) for values in columns.values()],
            names=list(columns),
        )


def index_rows(vocabulary: np.ndarray):
    """The Arrow function that indexes a task's documents, one row for each block."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = BlockBuilder(len(vocabulary))
        for rows, texts in slices(batches, "text", SLICE_BYTES):
            block.add(rows.column("doc_id"), *hash_words(texts, BREAKS), vocabulary)
            block.n_bytes += len(texts.data)
            if block.n_docs >= BLOCK_DOCS or block.n_bytes >= BLOCK_BYTES:
                yield block.row()
                block = BlockBuilder(len(vocabulary))
        if block.n_docs:
            yield block.row()

    return run


def summed(lists: list[Postings]) -> Postings:
    """One list with every document of the lists and the sum of its values."""
    docs, values = (np.concatenate(part) for part in zip(*lists, strict=True))
    order = np.argsort(docs, kind="stable")
    docs = docs[order]
    starts = np.flatnonzero(np.r_[True, docs[1:] != docs[:-1]])
    return docs[starts], np.add.reduceat(values[order], starts)


def best_in_block(lists: list[Postings], n_docs: int, threshold: int) -> Postings:
    """The documents of a block that score at least ``threshold``, with their scores."""
    short = [one for one in lists if len(one[0]) <= SHORT_SHARE * n_docs]
    lists = [one for one in lists if len(one[0]) > SHORT_SHARE * n_docs] + ([summed(short)] if short else [])
    lists.sort(key=lambda one: one[1].max())
    reach = np.cumsum([one[1].max() for one in lists])
    skipped = min(int(np.searchsorted(reach, threshold)), len(lists))
    if skipped == len(lists):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    docs, scores = summed(lists[skipped:])
    for i in range(skipped - 1, -1, -1):
        hopeful = scores + reach[i] >= threshold
        docs, scores = docs[hopeful], scores[hopeful]
        there = np.minimum(np.searchsorted(lists[i][0], docs), len(lists[i][0]) - 1)
        scores = scores + np.where(lists[i][0][there] == docs, lists[i][1][there], 0)
    hopeful = scores >= max(threshold, 1)
    return docs[hopeful], scores[hopeful]


def search_rows(queries: Queries, weights: np.ndarray, n_docs: int, n_words: int, top: int):
    """The Arrow function that returns the best documents of a task's blocks for every query."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        nothing = np.zeros(0, np.int64)
        best = [(nothing, nothing)] * len(queries.ids)
        for batch in batches:
            for row in range(batch.num_rows):
                ids, lengths, sizes, docs, counts = (
                    batch.column(name)[row].values.to_numpy(zero_copy_only=False).astype(np.int64)
                    for name in ("doc_ids", "lengths", "sizes", "docs", "counts")
                )
                norms = 75 + 25 * lengths * n_docs // n_words
                impacts = 1_000_000_000 * counts // (1000 * counts + 12 * norms[docs])
                ends = np.cumsum(sizes)
                for q, (terms, repeats) in enumerate(zip(queries.terms, queries.repeats, strict=True)):
                    lists = [
                        (docs[ends[t] - sizes[t] : ends[t]], impacts[ends[t] - sizes[t] : ends[t]] * (weights[t] * n))
                        for t, n in zip(terms, repeats, strict=True)
                        if sizes[t] and weights[t]
                    ]
                    if not lists:
                        continue
                    threshold = int(best[q][1][-1]) if len(best[q][1]) == top else 0
                    found, scores = best_in_block(lists, len(ids), threshold)
                    found, scores = np.r_[best[q][0], ids[found]], np.r_[best[q][1], scores]
                    order = np.lexsort((found, -scores))[:top]
                    best[q] = found[order], scores[order]
        numbers = np.repeat(np.arange(len(best)), [len(found) for found, _ in best])
        yield pa.RecordBatch.from_pydict(
            {
                "query": pa.array(numbers, pa.int32()),
                "doc_id": np.concatenate([nothing, *(found for found, _ in best)]),
                "score": np.concatenate([nothing, *(scores for _, scores in best)]),
            }
        )

    return run


def search_batch(docs: DataFrame, queries: Queries, top: int) -> DataFrame:
    """``(query, rank, doc_id, score)``: the best documents for each of these queries, by its number."""
    index = store_rows(
        docs.mapInArrow(
            index_rows(queries.vocabulary),
            "doc_ids array<bigint>, lengths array<bigint>, sizes array<bigint>, docs array<int>, counts array<int>",
        ),
        "zstd",
    )
    lengths = index.select(F.explode("lengths").alias("n")).where("n > 0")
    n_docs, n_words = lengths.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    held = index.select(F.posexplode("sizes").alias("term", "n")).groupBy("term").agg(F.sum("n")).collect()
    weights = np.zeros(len(queries.vocabulary), np.int64)
    for term, n in held:
        weights[term] = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1)))
    found = index.mapInArrow(
        search_rows(queries, weights, n_docs, max(1, n_words), top), "query int, doc_id bigint, score bigint"
    )
    order = Window.partitionBy("query").orderBy(F.desc("score"), F.asc("doc_id"))
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)


def search_texts(
    docs: DataFrame,
    items: DataFrame,
    top: int = TOP,
    id_column: str = "doc_id",
    text_column: str = "text",
    item_column: str = "item_id",
) -> DataFrame:
    """The ``top`` documents for every item: ``item_id``, ``rank`` (from 1), ``doc_id`` and ``score``.

    A document's score is the sum over the item's terms, repeats included, of the
    term's weight times how much the document is about it. The first falls with the
    number of documents that hold the term, the second grows with its occurrences and
    falls with the document's length. Equal scores are ranked by ``doc_id``.

    Null texts and texts without terms find nothing and are not found. Repeated items
    count once; several texts under one ``item_id`` are searched for together. Items and
    documents without an id are left out. Repeated documents are ranked one by one.
    """
    slim = docs.select(F.col(id_column).cast("bigint").alias("doc_id"), F.col(text_column).cast("string").alias("text"))
    slim = slim.where("doc_id is not null")
    asked = items.select(F.col(item_column).alias("item_id"), F.col(text_column).cast("string").alias("text"))
    asked = asked.where("item_id is not null and text is not null").distinct()
    n_bytes = asked.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_batches = n_bytes // BATCH_BYTES + 1
    results = []
    for batch in range(n_batches):
        texts: dict[object, set[str]] = {}
        for item_id, text in asked.where(F.pmod(F.xxhash64("item_id"), F.lit(n_batches)) == batch).collect():
            texts.setdefault(item_id, set()).add(text)
        queries = Queries.from_texts(texts)
        names = docs.sparkSession.createDataFrame(
            list(enumerate(queries.ids)), f"query int, item_id {asked.schema['item_id'].dataType.simpleString()}"
        )
        found = search_batch(slim, queries, top).join(F.broadcast(names), "query")
        results.append(found.select("item_id", "rank", "doc_id", "score"))
    every = results[0]
    for result in results[1:]:
        every = every.unionAll(result)
    return every
