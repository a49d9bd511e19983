"""Repetition rules: how much of a text is made of passages it repeats.

A suffix array over the words of each text puts equal passages next to each
other. The longest common prefix of two neighbours bounds an interval of
suffixes that share a passage; the deepest interval above a suffix gives the
longest repeated passage that starts there, so the union of these spans is the
union of all maximal repeats. A text is kept while that union covers a limited
share of its words and no single repeat is too long.

The arrays of a few megabytes of texts are built together in NumPy: ranks of
passages of 1, 2, 4, ... words, each from two ranks of the half length. Only
suffixes that still tie are ranked again, so ordinary prose needs few steps.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.llm.words import Texts, Words, binary_runs, slices, split_words

SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_covered_words", "longest_repeat"]


def ranked_suffixes(codes: np.ndarray, text: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """The suffix array of each text, and the ranks of its passages of 1, 2, 4, ... words.

    ``text`` numbers the text of each word and ``end`` is the position after its
    last word. Texts are ranked apart, so passages of two texts never tie.
    """
    n = len(codes)
    key = text.astype(np.int64) * (int(codes.max(initial=0)) + 1) + codes
    order = np.argsort(key)
    slots = np.arange(n)
    rank = np.empty(n, np.int32)
    levels: list[np.ndarray] = []
    active, held, key = slots, order, key[order]
    span = 1
    while len(active):
        new = np.r_[True, key[1:] != key[:-1]]
        rank[held] = active[np.maximum.accumulate(np.where(new, np.arange(len(active)), 0))]
        levels.append(rank.copy())
        active = active[~(new & np.r_[new[1:], True])]
        held = order[active]
        follow = held + span
        inside = follow < end[held]
        key = (rank[held].astype(np.int64) << 32) | np.where(inside, rank[np.where(inside, follow, 0)] + 1, 0)
        by_key = np.argsort(key)
        held, key = held[by_key], key[by_key]
        order[active] = held
        span *= 2
    return order, levels


def longest_repeats(codes: np.ndarray, text: np.ndarray, end: np.ndarray) -> np.ndarray:
    """For each word, the length of the longest passage from there that its text holds elsewhere too."""
    longest = np.zeros(len(codes), np.int64)
    if len(codes) < 2:
        return longest
    order, levels = ranked_suffixes(codes, text, end)
    ties = np.flatnonzero(levels[0][order[1:]] == levels[0][order[:-1]])
    left, right = order[ties], order[ties + 1]
    common = np.zeros(len(ties), np.int64)
    for level in range(len(levels) - 1, -1, -1):
        a, b = left + common, right + common
        inside = (a < end[left]) & (b < end[right])
        same = inside & (levels[level][np.where(inside, a, 0)] == levels[level][np.where(inside, b, 0)])
        common += same * (1 << level)
    np.maximum.at(longest, left, common)
    np.maximum.at(longest, right, common)
    return longest


def covered(starts: np.ndarray, lengths: np.ndarray, n: int) -> np.ndarray:
    """Which of ``n`` positions lie in the union of the spans."""
    edges = np.bincount(starts, minlength=n + 1) - np.bincount(starts + lengths, minlength=n + 1)
    return np.cumsum(edges[:n]) > 0


def per_text(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """How many flags are set between consecutive bounds."""
    return np.diff(np.searchsorted(np.flatnonzero(flags), bounds))


def worded_lines(texts: Texts, words: Words) -> tuple[np.ndarray, np.ndarray]:
    """The text number and the content code of every line that holds a word."""
    breaks = np.flatnonzero(texts.data == 10)
    ends = np.r_[texts.offsets[1:], breaks]
    text = np.r_[np.arange(len(texts.offsets) - 1), np.searchsorted(texts.offsets, breaks, side="right") - 1]
    # At equal positions the end of a text comes before the first break of the next one.
    order = np.argsort(ends, kind="stable")
    ends, text, is_break = ends[order], text[order], order >= len(texts.offsets) - 1
    starts = np.r_[0, ends[:-1] + is_break[:-1]]
    codes = binary_runs(texts.data[texts.data != 10], ends - starts).dictionary_encode().indices
    full = np.searchsorted(words.starts, ends) > np.searchsorted(words.starts, starts)
    return text[full], codes.to_numpy(zero_copy_only=False)[full]


def repetition_counts(min_words: int):
    """The Arrow function behind :func:`repetition_rules`: one row of counts per text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in slices(batches, "text"):
            data, offsets = texts.data, texts.offsets
            words = split_words(texts)
            first, n = words.first, len(words.starts)
            per_row = np.diff(first)
            text = np.repeat(np.arange(len(per_row)), per_row)
            codes, _ = words.codes()
            longest = longest_repeats(codes, text, first[1:][text])

            windows = np.flatnonzero(longest >= 3)
            repeated = covered(windows, np.full(len(windows), 3), n)
            passages = np.flatnonzero(longest >= min_words)
            spans = covered(passages, longest[passages], n)
            most = np.zeros(len(per_row), np.int64)
            np.maximum.at(most, text[passages], longest[passages])

            line_text, lines = worded_lines(texts, words)
            distinct = np.unique(line_text << 32 | lines) >> 32
            repeats = np.bincount(line_text, minlength=len(per_row)) - np.bincount(distinct, minlength=len(per_row))

            inner = np.zeros(len(data) + 1, np.int64)
            np.cumsum((data & 0xC0) != 0x80, out=inner[1:])
            chars = np.zeros(n + 1, np.int64)
            np.cumsum(inner[words.starts + words.lengths] - inner[words.starts], out=chars[1:])
            counts = [
                per_row,
                np.diff(chars[first]),
                per_text(SYMBOLS[data], offsets),
                repeats,
                per_text(repeated, first),
                per_text(spans, first),
                most,
            ]
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), *(pa.array(c, pa.int64()) for c in counts)], names=["doc_id", *COUNTS]
            )

    return run


def repetition_rules(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    min_words: int = 8,
    max_covered: float = 0.3,
    max_repeat: int = 100,
) -> DataFrame:
    """Judge every text by the passages of ``min_words`` or more words that it repeats.

    One row per input row: ``doc_id``, the counts of :data:`COUNTS`,
    ``base_failed`` (under 50 words, or over half of them in repeated three-word
    windows) and ``kept``, which is false for those and for texts whose repeats
    cover more than ``max_covered`` of the words or hold more than
    ``max_repeat`` words in one passage.

    A null or empty text has zero counts and fails the base rule. Repeated rows
    are judged one by one, a null id stays null, and other columns are ignored.
    """
    slim = docs.select(F.col(id_column).cast("bigint").alias("doc_id"), F.col(text_column).cast("string").alias("text"))
    schema = "doc_id bigint, " + ", ".join(f"{c} bigint" for c in COUNTS)
    counts = slim.mapInArrow(repetition_counts(min_words), schema)
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    excess = (F.col("n_covered_words") > max_covered * F.col("n_words")) | (F.col("longest_repeat") > max_repeat)
    return counts.withColumns({"base_failed": failed, "kept": ~failed & ~excess})
