"""Token files: all ids of many documents in one array, with Elias-Fano coded document boundaries.

A file holds, in this order:

* the ids of its documents, one after the other, as little-endian unsigned
  integers of 16 bits (32 bits if the vocabulary needs them);
* the end of every document in that array, Elias-Fano coded;
* the document ids, less the smallest one, Elias-Fano coded too;
* a trailer of fixed size with the counts that locate these parts.

Documents are in ascending order of their id, within a file and from file to
file. A reader opens a file at its trailer, finds document ``i`` with two select
operations and reads just its ids.
"""

from __future__ import annotations

import os
import struct
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkrank.llm.elias_fano import EliasFano
from linkrank.llm.storage import open_storage
from linkrank.llm.words import Texts, slices, split_words
from linkrank.session import cut_lineage, scratch_path

MAGIC = b"IDSEFv01"
#: Magic, bytes per id, ids, documents, documents without an id, smallest id, and low bits and sizes of both codes.
TRAILER = struct.Struct("<8s4Qq6Q")
#: A task starts a new file once the current one holds this many ids or documents.
FILE_IDS, FILE_DOCS = 1 << 27, 1 << 18
#: Words whose ids a worker remembers: those seen lately, and as many from before.
REMEMBERED = 400_000
#: ASCII signs that form tokens of their own after a letter.
SIGNS = b".,;:!?|$%&*#"
#: New words are encoded in one text each so many, with this word after each of them to tell their ids apart.
TOGETHER, MARK = 256, b"0"


class WordEncoder:
    """Encodes texts word by word and remembers the ids of words it has seen.

    This suits vocabularies whose tokens never cross white space and do not
    depend on it. A sign that ends a word is split off first, and letters are
    folded, as the vocabulary would do, so that more words are known already.
    """

    def __init__(self, path: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.width = 2 if self.tokenizer.get_vocab_size() <= 1 << 16 else 4
        (self.mark,) = self.tokenizer.encode(MARK.decode(), add_special_tokens=False).ids
        self.known: dict[bytes, bytes] = {}
        self.before: dict[bytes, bytes] = {}

    @staticmethod
    def pieces(word: bytes) -> tuple[bytes, bytes]:
        """A word's stem and the signs after it, or all of it if it cannot be cut."""
        stem = word.rstrip(SIGNS)
        if len(stem) == len(word):
            return (word if b"<|" in word else word.lower()), b""
        # Folding can add a combining mark to the last letter, which would take the sign to itself.
        if not stem or not (stem[-1:].isalpha() or stem.decode()[-1].lower()[-1].isalpha()):
            return word, b""
        return (stem if b"<|" in stem else stem.lower()), word[len(stem) :]

    def token_ids(self, texts: list[bytes]) -> list[np.ndarray]:
        coded = self.tokenizer.encode_batch_fast([text.decode() for text in texts], add_special_tokens=False)
        return [np.array(c.ids, "<u4") for c in coded]

    def learn(self, pieces: list[bytes]) -> None:
        """Remember the ids of new pieces. Those that hold the mark themselves are encoded one by one."""
        alone = [piece for piece in pieces if MARK in piece]
        self.known.update(zip(alone, (ids.tobytes() for ids in self.token_ids(alone)), strict=True))
        others = [piece for piece in pieces if MARK not in piece]
        gap = b" " + MARK + b" "
        joined = [gap.join(others[i : i + TOGETHER]) + gap for i in range(0, len(others), TOGETHER)]
        if joined:
            ids = np.concatenate(self.token_ids(joined))
            ends = (np.flatnonzero(ids == self.mark) * 4).tolist()
            starts = [0, *(end + 4 for end in ends[:-1])]
            flat = ids.tobytes()
            self.known.update((piece, flat[a:b]) for piece, a, b in zip(others, starts, ends, strict=True))

    def encode(self, words: list[bytes]) -> list[bytes]:
        """The ids of every word as little-endian unsigned 32-bit integers."""
        if len(self.known) > REMEMBERED:
            self.known, self.before = {}, self.known
        known, before = self.known, self.before
        missing = [word for word in words if word not in known]
        known.update((word, before[word]) for word in missing if word in before)
        cut = {word: self.pieces(word) for word in missing if word not in known}
        self.learn(list({piece for pair in cut.values() for piece in pair if piece and piece not in known}))
        known[b""] = b""
        known.update((word, known[stem] + known[signs]) for word, (stem, signs) in cut.items())
        return [known[word] for word in words]


#: One encoder per vocabulary and worker process, kept from task to task.
ENCODERS: dict[str, WordEncoder] = {}


def encoder(path: str) -> WordEncoder:
    if path not in ENCODERS:
        ENCODERS[path] = WordEncoder(path)
    return ENCODERS[path]


def gather(flat: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The runs of ``flat`` with these starts and lengths, one after the other."""
    ends = np.cumsum(lengths)
    shift = np.repeat(starts - (ends - lengths), lengths)
    return flat[np.arange(len(shift)) + shift]


def encode_texts(texts: Texts, coder: WordEncoder, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """All ids of the texts, each closed by ``end_id``, and the number of ids of each text."""
    words = split_words(texts)
    codes, distinct = words.codes()
    coded = coder.encode(distinct.to_pylist())
    lengths = np.array([len(c) // 4 for c in coded] + [1], np.int64)
    flat = np.frombuffer(b"".join(coded) + np.array([end_id], "<u4").tobytes(), "<u4")
    # The end id takes part as one more word at the end of every text.
    codes = np.insert(codes.astype(np.int64), words.first[1:], len(coded))
    starts = np.cumsum(lengths) - lengths
    sizes = np.r_[0, np.cumsum(lengths[codes])]
    bounds = words.first + np.arange(len(words.first))
    return gather(flat, starts[codes], lengths[codes]), np.diff(sizes[bounds])


class TokenFileWriter:
    """Writes one token file front to back; only the document boundaries are held in memory."""

    def __init__(self, storage: fs.FileSystem, path: str, width: int) -> None:
        self.out = storage.open_output_stream(path, compression=None)
        self.width, self.n_ids, self.n_docs = width, 0, 0
        self.lengths: list[np.ndarray] = []
        self.doc_ids: list[pa.Array] = []

    def add(self, ids: np.ndarray, lengths: np.ndarray, doc_ids: pa.Array) -> None:
        self.out.write(ids.astype(f"<u{self.width}").tobytes())
        self.n_ids += len(ids)
        self.n_docs += len(lengths)
        self.lengths.append(lengths)
        self.doc_ids.append(doc_ids)

    def close(self) -> None:
        names = pa.concat_arrays(self.doc_ids)
        known = names.drop_null().to_numpy(zero_copy_only=False)
        smallest = int(known[0]) if len(known) else 0
        ends = EliasFano.encode(np.cumsum(np.concatenate(self.lengths)))
        ids = EliasFano.encode(known.astype(np.uint64) - np.uint64(smallest % (1 << 64)))
        for part in (ends.low, ends.high, ids.low, ids.high):
            self.out.write(part.tobytes())
        sizes = (ends.low_bits, len(ends.low), len(ends.high), ids.low_bits, len(ids.low), len(ids.high))
        self.out.write(TRAILER.pack(MAGIC, self.width, self.n_ids, len(names), names.null_count, smallest, *sizes))
        self.out.close()


@dataclass
class TokenFile:
    """An open token file."""

    source: pa.NativeFile
    width: int
    n_docs: int
    n_unnamed: int
    smallest: int
    ends: EliasFano
    names: EliasFano

    @classmethod
    def open(cls, path: str) -> TokenFile:
        storage, inner = open_storage(path)
        source = storage.open_input_file(inner)
        source.seek(source.size() - TRAILER.size)
        magic, width, n_ids, n_docs, n_unnamed, smallest, *sizes = TRAILER.unpack(source.read(TRAILER.size))
        if magic != MAGIC:
            raise ValueError(f"not a token file: {path}")
        source.seek(width * n_ids)

        def coded(n: int, low_bits: int, low: int, high: int) -> EliasFano:
            return EliasFano(n, low_bits, *(np.frombuffer(source.read(size), np.uint8) for size in (low, high)))

        return cls(source, width, n_docs, n_unnamed, smallest, coded(n_docs, *sizes[:3]), coded(n_docs - n_unnamed, *sizes[3:]))

    def read_ids(self, start: int, end: int) -> np.ndarray:
        self.source.seek(self.width * start)
        return np.frombuffer(self.source.read(self.width * (end - start)), f"<u{self.width}")

    def document(self, i: int) -> np.ndarray:
        """The ids of document ``i`` of this file."""
        return self.read_ids(self.ends.select(i - 1) if i else 0, self.ends.select(i))

    def doc_ids(self) -> pa.Array:
        """The document ids in order; documents without one come first."""
        named = (self.names.values() + np.uint64(self.smallest % (1 << 64))).astype(np.int64)
        return pa.concat_arrays([pa.nulls(self.n_unnamed, pa.int64()), pa.array(named)])


def file_writer(folder: str, vocabulary: str, end_id: int):
    """The Arrow function that writes a task's documents and returns one row per file."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        storage, root = open_storage(folder)
        storage.create_dir(root, recursive=True)
        coder, part, number, writer, name = encoder(vocabulary), TaskContext.get().partitionId(), 0, None, ""

        def finished() -> pa.RecordBatch:
            writer.close()
            row = {"token_file": f"{folder}/{name}", "part": part, "number": number, "n_ids": writer.n_ids}
            return pa.RecordBatch.from_pylist([row])

        for rows, texts in slices(batches, "text"):
            if writer is None:
                name = f"{uuid.uuid4().hex}.ids"
                writer = TokenFileWriter(storage, f"{root}/{name}", coder.width)
            writer.add(*encode_texts(texts, coder, end_id), rows.column("doc_id"))
            if writer.n_ids >= FILE_IDS or writer.n_docs >= FILE_DOCS:
                yield finished()
                writer, number = None, number + 1
        if writer is not None:
            yield finished()

    return run


def write_token_files(
    docs: DataFrame,
    vocabulary: str,
    end_id: int,
    folder: str | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Encode every document and write the ids in ascending order of ``doc_id``.

    ``vocabulary`` is a tokenizers file that every executor can read, and
    ``end_id`` closes each document. Returns one row per file: ``token_file``,
    ``start`` (ids in all files before it) and ``n_ids``.

    A null or empty text has the end id alone. Rows with a null id come first,
    repeated ids follow each other, and an empty table writes no file.
    """
    folder = folder or scratch_path(docs.sparkSession, "tokens")
    slim = docs.select(F.col(id_column).cast("bigint").alias("doc_id"), F.col(text_column).cast("string").alias("text"))
    # The hash spreads a repeated id over several tasks, which keep its rows next to each other.
    keyed = slim.withColumn("spread", F.xxhash64("text"))
    ordered = keyed.repartitionByRange("doc_id", "spread").sortWithinPartitions("doc_id", "spread").drop("spread")
    files = cut_lineage(
        ordered.mapInArrow(
            file_writer(folder, vocabulary, end_id), "token_file string, part bigint, number bigint, n_ids bigint"
        )
    )
    # One small row per file: the running sum is taken in one place, and each file's row stays where it is.
    before = Window.orderBy("part", "number").rowsBetween(Window.unboundedPreceding, -1)
    starts = files.select("token_file", F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("start"))
    return files.join(F.broadcast(starts), "token_file").select("token_file", "start", "n_ids")


def file_reader(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The Arrow function that reads the documents of the files named in its rows."""
    for batch in batches:
        for path, start in zip(batch.column("token_file").to_pylist(), batch.column("start").to_pylist(), strict=True):
            file = TokenFile.open(path)
            bounds = np.r_[0, file.ends.values().astype(np.int64)]
            names, doc = file.doc_ids(), 0
            while doc < file.n_docs:
                # As many documents as fit a few megabytes of ids, one at least.
                last = max(doc + 1, int(np.searchsorted(bounds, bounds[doc] + (1 << 20), side="right")) - 1)
                ids = file.read_ids(bounds[doc], bounds[last]).astype("<u4")
                cuts = bounds[doc : last + 1] - bounds[doc]
                sums = [zlib.crc32(ids[a:b]) for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
                yield pa.RecordBatch.from_pydict(
                    {
                        "doc_id": names[doc:last],
                        "start": pa.array(bounds[doc:last] + start),
                        "n_tokens": pa.array(np.diff(cuts)),
                        "ids_crc32": pa.array(sums, pa.int64()),
                    }
                )
                doc = last


def read_token_files(files: DataFrame) -> DataFrame:
    """One row per document of the files: ``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32``.

    ``start`` counts the ids of all documents before it, and ``ids_crc32`` is the
    checksum of its ids as little-endian unsigned 32-bit integers.
    """
    return files.select("token_file", "start").mapInArrow(
        file_reader, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint"
    )
