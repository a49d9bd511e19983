"""Splitting Arrow text columns into words with NumPy, one bounded slice at a time.

A word is a maximal run of characters other than space and the ASCII controls
tab to carriage return. All of these are single bytes in UTF-8, so the split
works on the encoded bytes and never decodes a text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text handled at once; a longer text forms a slice of its own.
SLICE_BYTES = 4 << 20

IS_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
#: Byte values with the ASCII capitals folded to small letters.
LOWER = np.where((np.arange(256) >= 65) & (np.arange(256) <= 90), np.arange(256) + 32, np.arange(256)).astype(np.uint8)

#: Word hashes read bytes as numbers to this base: a capital counts like its small letter, and none as zero.
HASH_BASE = 0x9E3779B97F4A7C15
HASH_DIGITS = (LOWER + 1).astype(np.uint8).tobytes()


@dataclass
class Texts:
    """UTF-8 bytes of consecutive texts; text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray


@dataclass
class Words:
    """The words of some texts in order; those of text ``i`` are ``first[i]`` to ``first[i + 1]``."""

    starts: np.ndarray
    lengths: np.ndarray
    first: np.ndarray
    values: pa.Array

    def codes(self) -> tuple[np.ndarray, pa.Array]:
        """Each word as a number, equal for equal words, and the distinct words by number."""
        coded = self.values.dictionary_encode()
        return coded.indices.to_numpy(zero_copy_only=False), coded.dictionary


def text_bytes(column: pa.Array) -> Texts:
    """The bytes and offsets of a string column; null counts as empty."""
    if column.null_count:
        column = pc.fill_null(column, "")
    if not len(column):
        return Texts(np.zeros(0, np.uint8), np.zeros(1, np.int64))
    width = np.int64 if pa.types.is_large_string(column.type) else np.int32
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, dtype=width)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    return Texts(raw[bounds[0] : bounds[-1]], bounds - bounds[0])


def row_runs(
    column: pa.Array, max_rows: int | None = None, max_bytes: int = SLICE_BYTES
) -> Iterator[tuple[int, int]]:
    """Cut a text column into runs of rows with at most ``max_bytes`` of text (one row at least)."""
    offsets, row = text_bytes(column).offsets, 0
    while row < len(column):
        last = int(np.searchsorted(offsets, offsets[row] + max_bytes, side="right")) - 1
        last = min(max(last, row + 1), len(column), row + (max_rows or len(column)))
        yield row, last
        row = last


def slices(
    batches: Iterator[pa.RecordBatch], text_column: str, max_bytes: int = SLICE_BYTES
) -> Iterator[tuple[pa.RecordBatch, Texts]]:
    """Record batches cut into such runs, each with the bytes of its texts."""
    for batch in batches:
        for row, last in row_runs(batch.column(text_column), max_bytes=max_bytes):
            part = batch.slice(row, last - row)
            yield part, text_bytes(part.column(text_column))


def binary_runs(data: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Consecutive runs of ``data`` with the given lengths as an Arrow binary array."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return pa.Array.from_buffers(
        pa.large_binary(), len(lengths), [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(data))]
    )


def word_bounds(texts: Texts, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and length of every run of bytes that are ``inside`` a word; no word goes on into the next text."""
    data, offsets = texts.data, texts.offsets
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    # A text that begins inside a run begins a new word, and ends the one before.
    begins = offsets[:-1][offsets[:-1] < len(data)]
    opens[begins] = inside[begins]
    ends = begins[begins > 0] - 1
    closes[ends] = inside[ends]
    starts = np.flatnonzero(opens)
    return starts, np.flatnonzero(closes) + 1 - starts


def split_words(texts: Texts, lower: bool = False) -> Words:
    """The words of every text, with ASCII capitals folded when ``lower``."""
    inside = ~IS_SPACE[texts.data]
    starts, lengths = word_bounds(texts, inside)
    kept = texts.data[inside]
    values = binary_runs(LOWER[kept] if lower else kept, lengths)
    return Words(starts, lengths, np.searchsorted(starts, texts.offsets), values)


@lru_cache(maxsize=4)
def powers(base: int, bits: int) -> np.ndarray:
    """The first ``2 ** bits`` powers of ``base`` in 64 bits, kept for the next texts."""
    steps = np.full(1 << bits, base, np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


def hash_words(texts: Texts, separators: np.ndarray = IS_SPACE) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every word, ASCII capitals folded, and where each text's words begin.

    The words of text ``i`` are ``first[i]`` to ``first[i + 1]``. ``separators`` tells
    for each byte value whether it ends a word. A word's hash is its bytes read as the
    digits of a number, so running sums over all bytes give every word at once.
    """
    data = texts.data.tobytes()
    inside = np.frombuffer(data.translate((~separators).tobytes()), bool)
    starts, lengths = word_bounds(texts, inside)
    sums = np.zeros(len(data) + 1, np.uint64)
    digits = np.frombuffer(data.translate(HASH_DIGITS), np.uint8)
    bits = max(20, len(data).bit_length())
    np.cumsum(digits * powers(HASH_BASE, bits)[: len(data)], out=sums[1:])
    hashes = (sums[starts + lengths] - sums[starts]) * powers(pow(HASH_BASE, -1, 1 << 64), bits)[starts]
    hashes ^= hashes >> np.uint64(32)
    hashes *= np.uint64(HASH_BASE)
    return hashes ^ (hashes >> np.uint64(29)), np.searchsorted(starts, texts.offsets)
