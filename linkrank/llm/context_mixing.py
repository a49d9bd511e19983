"""How many bits a text needs, by logistic mixing of context predictions.

A text is coded bit by bit. Several predictors each look up, for the bytes just
before and the bits of the current byte so far, how often the next bit was one in
the training documents. Their predictions, as log-odds, are added with weights;
the sum gives the probability of the bit, and so its cost in bits.

The weights depend on a gate, the position of the bit in its byte. Those at the
start of a text are learned from all training documents, and every document
refines its own set while it is read: after every few bytes they move along the
gradient of the cost. A constant input corrects lasting bias. A score therefore
depends only on the text and what was learned, not on the rows scored with it.

Contexts are counted exactly, in a table that grows with the corpus: no two share
their counts. Those that make up at least one in ``FREQUENT_SHARE`` of all bytes,
of which there cannot be many more than that, are sent to the tasks that read the
texts. The others meet the blocks of texts that ask for them in a join.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.llm.words import Texts, slices, text_bytes
from linkrank.session import cut_lineage, store_rows

#: Bytes of context that each predictor sees.
ORDERS = (2, 3, 5)
FREQUENT_SHARE = 1 << 20
#: Bytes of a document after which its weights are refined.
STRETCH = 4
#: Where learning the first weights begins, by predictor and then for the constant input.
#: Without training documents they stay like this.
UNTRAINED_WEIGHTS = (0.25, 0.45, 0.5, 0.0)
#: The first weights are learned in at most so many steps, and in fewer when none moves by more than this.
LEARNING_STEPS, SETTLED = 8, 1e-3
RATE = 0.02
#: Log-odds beyond which no prediction goes; the product over a byte's bits then stays in range.
MOST_CERTAIN = np.float32(10)
#: Bytes of text, about, that are scored together.
BLOCK_BYTES = 8 << 20

#: For each bit of each byte value, 1 if it is one and -1 if not.
SIGNS = np.stack([(np.arange(256) >> 7 - bit & 1) * 2 - 1 for bit in range(8)]).astype(np.float32)
#: By the exclusive or of a byte and the most similar one seen in a context, what that one's log-odds
#: say about each bit: the same up to the first different bit, there the opposite, and then nothing.
#: The last column is for contexts never seen.
AGREEMENT = np.zeros((8, 257), np.float32)
for bit in range(8):
    AGREEMENT[bit, : 1 << 7 - bit] = 1
    AGREEMENT[bit, 1 << 7 - bit : 2 << 7 - bit] = -1


def with_contexts(texts: Texts) -> np.ndarray:
    """Every byte with the five before it in its text, as one number.

    The byte itself has the lowest 8 bits. Each earlier one has 9 bits, which are
    zero before the start of the text.
    """
    pairs = texts.data.astype(np.int64)
    for back in range(1, max(ORDERS) + 1):
        pairs[back:] |= (texts.data[:-back].astype(np.int64) + 1) << 9 * back - 1
    for depth in range(max(ORDERS)):
        places = texts.offsets[:-1] + depth
        pairs[places[places < texts.offsets[1:]]] &= (1 << 9 * depth + 8) - 1
    return pairs


def shortened(pairs: np.ndarray, order: int) -> np.ndarray:
    """The same bytes with ``order`` bytes of context, marked so that orders never mix."""
    return pairs & (1 << 9 * order + 8) - 1 | order << 56


def pair_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each byte follows each context in each slice of a task's texts."""
    for _, texts in slices(batches, "text"):
        counted = pa.array(with_contexts(texts)).value_counts()
        yield pa.RecordBatch.from_arrays([counted.field("values"), counted.field("counts")], ["pair", "n"])


def gathered_pairs(batches: Iterator[pa.RecordBatch]) -> tuple[np.ndarray, np.ndarray]:
    """The pairs of a task and their counts."""
    parts = [[batch.column(name).to_numpy() for name in ("pair", "n")] for batch in batches]
    pairs, n = zip(*parts, strict=True) if parts else ([np.zeros(0, np.int64)],) * 2
    return np.concatenate(pairs), np.concatenate(n)


def context_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per context of every order, with its count and the bytes that follow it.

    A follower is its count times 256 plus the byte. All pairs that share the last
    two bytes of context must be in one task.
    """
    pairs, n = gathered_pairs(batches)
    for order in ORDERS if len(pairs) else ():
        distinct, place = np.unique(shortened(pairs, order), return_inverse=True)
        times = np.bincount(place, weights=n).astype(np.int64)
        first = np.flatnonzero(np.diff(distinct >> 8, prepend=-1))
        totals = np.add.reduceat(times, first)
        bounds = np.append(first, len(distinct)).astype(np.int32)
        followers = pa.ListArray.from_arrays(bounds, pa.array(times << 8 | distinct & 255))
        rows = pa.RecordBatch.from_arrays([pa.array(distinct[first] >> 8), pa.array(totals), followers], ["context", "n", "followers"])
        for row in range(0, len(first), 100_000):
            yield rows.slice(row, 100_000)


def own_bit_counts(pairs: np.ndarray, n: np.ndarray) -> np.ndarray:
    """For 0 to 8 bits of each byte, how often its context was followed by a byte that begins with them.

    The pairs must be sorted and distinct.
    """
    counts = np.empty((9, len(pairs)))
    for known in range(9):
        first = np.flatnonzero(np.diff(pairs >> 8 - known, prepend=-1))
        counts[known] = np.repeat(np.add.reduceat(n, first), np.diff(first, append=len(pairs))) if len(pairs) else 0
    return counts


@dataclass
class ContextCounts:
    """Sorted pairs of context and byte, with their counts. A context has all its pairs here or none."""

    pairs: np.ndarray
    n: np.ndarray

    @classmethod
    def from_rows(cls, rows: pa.Table) -> ContextCounts:
        """From columns ``context`` and ``followers``; repeated contexts count once."""
        followers = rows["followers"].combine_chunks()
        lengths = followers.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
        values = followers.flatten().to_numpy()
        pairs, first = np.unique(np.repeat(rows["context"].to_numpy(), lengths) << 8 | values & 255, return_index=True)
        return cls(pairs, values[first] >> 8)

    @cached_property
    def odds(self) -> np.ndarray:
        """By bit and pair, the log-odds that the bit is as in the pair's byte."""
        counts = own_bit_counts(self.pairs, self.n)
        return np.log((counts[1:] + 0.1) / (counts[:-1] - counts[1:] + 0.1)).astype(np.float32)

    def holds(self, contexts: np.ndarray) -> np.ndarray:
        """Which of these contexts are here."""
        if not len(self.pairs):
            return np.zeros(len(contexts), bool)
        place = np.searchsorted(self.pairs, contexts << 8)
        return self.pairs.take(place, mode="clip") >> 8 == contexts

    def predict(self, wanted: np.ndarray) -> np.ndarray:
        """By bit and wanted pair, the log-odds that the bit is as in its byte; 0 where nothing is known."""
        if not len(self.pairs):
            return np.zeros((8, len(wanted)), np.float32)
        # The byte that shares the most leading bits is a neighbour in sorted order.
        after = np.searchsorted(self.pairs, wanted)
        before = np.maximum(after - 1, 0)
        after = np.minimum(after, len(self.pairs) - 1)
        differ_before, differ_after = self.pairs[before] ^ wanted, self.pairs[after] ^ wanted
        nearest = np.where(differ_after < differ_before, after, before)
        differ = np.minimum(np.minimum(differ_before, differ_after), 256)
        return self.odds.take(nearest, axis=1) * AGREEMENT.take(differ, axis=1)


def count_contexts(training: DataFrame) -> tuple[DataFrame, ContextCounts, DataFrame]:
    """All pairs of column ``text``, the counts of the frequent contexts, and a table of the others."""
    counted = training.select("text").mapInArrow(pair_counts, "pair bigint, n bigint").groupBy("pair").agg(F.sum("n").alias("n"))
    last_two = F.shiftright(F.col("pair").bitwiseAND((1 << 26) - 1), 8)
    pairs = cut_lineage(counted.repartition(last_two))
    contexts = store_rows(pairs.mapInArrow(context_rows, "context bigint, n bigint, followers array<bigint>"))
    least = max(1, (pairs.agg(F.sum("n")).first()[0] or 0) / FREQUENT_SHARE)
    frequent = contexts.where(F.col("n") >= least).select("context", "followers").toArrow()
    return pairs, ContextCounts.from_rows(frequent), contexts.where(F.col("n") < least).select("context", "followers")


def weight_slopes(weights: np.ndarray):
    """The Arrow function that sums the slope and curvature of the training documents' cost over the weights.

    Each byte is predicted from the counts without itself, as in a text not learned
    from. The pairs must be dealt out as for :func:`context_rows`.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, n = gathered_pairs(batches)
        slope, curve = np.zeros((8, len(ORDERS) + 1)), np.zeros((8, len(ORDERS) + 1, len(ORDERS) + 1))
        by_order = []
        for order in ORDERS:
            distinct, place = np.unique(shortened(pairs, order), return_inverse=True)
            by_order.append((own_bit_counts(distinct, np.bincount(place, weights=n, minlength=len(distinct))), place))
        for bit in range(8):
            given = np.empty((len(ORDERS) + 1, len(pairs)))
            for inputs, (counts, place) in zip(given, by_order, strict=False):
                inputs[:] = np.log((counts[bit + 1] - 0.9) / (counts[bit] - counts[bit + 1] + 0.1))[place]
            given[-1] = SIGNS[bit, pairs & 255]
            missed = 1 / (1 + np.exp(np.clip(weights[:, bit] @ given, -MOST_CERTAIN, MOST_CERTAIN)))
            slope[bit] = given @ (n * missed)
            curve[bit] = given * (n * missed * (1 - missed)) @ given.T
        yield pa.RecordBatch.from_pydict({"slopes": pa.array([np.concatenate([slope.ravel(), curve.ravel()])])})

    return run


def weight_step(weights: np.ndarray, slopes: np.ndarray) -> np.ndarray:
    """The weights after one Newton step; few documents move them little from where they began."""
    inputs = len(weights)
    slope, curve = slopes[: 8 * inputs].reshape(8, inputs), slopes[8 * inputs :].reshape(8, inputs, inputs)
    away = weights.T - UNTRAINED_WEIGHTS
    return weights + np.linalg.solve(curve + np.eye(inputs), (slope - away)[:, :, None])[:, :, 0].T


def learn_weights(pairs: DataFrame) -> np.ndarray:
    """The first weights of every text, by predictor, the constant input last, and bit of the byte."""
    weights = np.repeat(np.array(UNTRAINED_WEIGHTS)[:, None], 8, axis=1)
    for _ in range(LEARNING_STEPS):
        parts = pairs.mapInArrow(weight_slopes(weights), "slopes array<double>").toArrow()["slopes"].to_pylist()
        before, weights = weights, weight_step(weights, np.sum(parts, axis=0)) if parts else weights
        if np.abs(weights - before).max() < SETTLED:
            break
    return weights


def missing_contexts(texts: Texts, frequent: ContextCounts) -> np.ndarray:
    """The contexts in these texts whose counts are still to be joined."""
    pairs = pa.array(with_contexts(texts)).unique().to_numpy()
    contexts = np.concatenate([np.unique(shortened(pairs, order) >> 8) for order in ORDERS])
    return contexts[~frequent.holds(contexts)]


def text_bits(texts: Texts, known: list[ContextCounts], start: np.ndarray) -> np.ndarray:
    """The cost of every text in bits; an empty text costs nothing.

    ``start`` has the first weights by predictor, the constant input last, and bit.
    """
    coded = pa.array(with_contexts(texts)).dictionary_encode()
    pairs = coded.dictionary.to_numpy()
    # By input, bit of the byte, and distinct pair. The last pair is a filler that no input says anything about.
    inputs = np.zeros((len(ORDERS) + 1, 8, len(pairs) + 1), np.float32)
    for given, order in zip(inputs, ORDERS, strict=False):
        distinct, place = np.unique(shortened(pairs, order), return_inverse=True)
        given[:, :-1] = sum(counts.predict(distinct) for counts in known).take(place, axis=1)
    inputs[-1, :, :-1] = SIGNS.take(pairs & 255, axis=1)
    # All that is known about a pair lies together, so that looking it up touches one place in memory.
    by_pair = np.ascontiguousarray(inputs.reshape(-1, len(pairs) + 1).T)

    # Long texts first, so that those still being read are always the first ones; each is filled up to whole stretches.
    sizes = np.diff(texts.offsets)
    order = np.argsort(-sizes, kind="stable")
    stretches = -(-sizes // STRETCH)
    begins = (np.cumsum(stretches) - stretches) * STRETCH
    codes = np.full(int(stretches.sum()) * STRETCH, len(pairs), np.int32)
    codes[np.arange(len(texts.data)) + np.repeat(begins - texts.offsets[:-1], sizes)] = coded.indices.to_numpy()
    places = begins[order] + np.arange(STRETCH)[:, None]
    reading = np.searchsorted(-stretches[order], -np.arange(stretches.max(initial=0)))

    weights = np.repeat(start.astype(np.float32)[:, :, None], len(sizes), axis=2)
    bits = np.zeros(len(sizes))
    for done, n in enumerate(reading):
        # By input, bit of the byte, byte of the stretch, and text.
        found = by_pair.take(codes.take(places[:, :n] + done * STRETCH).ravel(), axis=0)
        given = np.ascontiguousarray(found.T).reshape(*inputs.shape[:2], STRETCH, n)
        own = weights[:, :, :n]
        mixed = (given * own[:, :, None]).sum(axis=0)
        np.clip(mixed, -MOST_CERTAIN, MOST_CERTAIN, out=mixed)
        inverse = 1 + np.exp(-mixed)
        # One over the probability of a byte is the product over its bits, so it needs one logarithm.
        bits[:n] += np.log2(inverse.prod(axis=0)).sum(axis=0)
        given *= 1 - 1 / inverse
        own += np.float32(RATE) * given.sum(axis=2)
    costs = np.empty(len(sizes))
    # Every filler costs exactly 8 bits.
    costs[order] = bits - 8 * (stretches * STRETCH - sizes)[order]
    return costs


def add_scores(blocks: DataFrame, rare: DataFrame, shared) -> DataFrame:
    """Replace ``text``, ``block`` and ``missing`` by ``score``, the log10 probability of the text.

    ``missing`` lists contexts for the whole block; ``rare`` has their counts.
    ``shared.value`` holds the frequent contexts and the first weights.
    """
    asked = blocks.select(F.col("block").alias("of_block"), F.explode("missing").alias("context")).join(rare, "context")
    kept = blocks.drop("missing")
    names = [name for name in kept.columns if name not in ("block", "text")]
    schema = ", ".join(f"`{name}` {kept.schema[name].dataType.simpleString()}" for name in names) + ", score double"

    def scored(rows: pa.Table, counts: pa.Table) -> pa.Table:
        learned = shared.value
        texts = text_bytes(rows["text"].combine_chunks())
        bits = text_bits(texts, [learned.contexts, ContextCounts.from_rows(counts)], learned.weights)
        return rows.select(names).append_column("score", pa.array(bits * -np.log10(2)))

    return kept.groupBy("block").cogroup(asked.groupBy("of_block")).applyInArrow(scored, schema)
