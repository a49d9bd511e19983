"""Benchmark decontamination with a spaced seed.

A spaced seed is a fixed mask over consecutive words that reads some positions
and ignores the others. Every position of a benchmark item and of a document is
hashed under the mask; equal hashes mark a possible overlap, also when a word at
an ignored position was replaced. Around each hit the two texts are compared
word by word, and an overlap counts if some window of ``MIN_OVERLAP`` words has
at most ``MAX_CHANGED`` substitutions.

The mask is chosen so that no such window escapes: wherever two of 13 words are
replaced, it still fits somewhere on words that were not.

The hashed benchmark is broadcast, so documents are read once, never shuffled,
and only hits leave the scan, with the few words around them. Hits of a text with
equal surroundings count once, on both sides, so a text that repeats a word or a
phrase many times meets an item that does the same in a few places only.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkrank.session import store_rows

#: The word positions that the mask reads, in a span of eight.
SEED = (0, 1, 3, 6, 7)
MIN_OVERLAP = 13
MAX_CHANGED = 2
#: Benchmark text that is hashed and broadcast in one pass over the documents.
#: A larger benchmark is searched in several passes of this size each.
BLOCK_BYTES = 16 << 20


def plain_words(text: Column) -> Column:
    """Lower-case runs of letters and digits; punctuation and markup between them do not count."""
    return F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), "")


def seed_hashes(texts: DataFrame, words: str, at: str) -> DataFrame:
    """Add one row per position where the mask fits: its place ``at`` (from 0) and ``seed_hash``."""
    shifted = [F.slice(words, F.lit(1 + offset), F.size(words)).alias(f"w{offset}") for offset in SEED]
    placed = texts.select("*", F.posexplode(F.arrays_zip(*shifted)).alias(at, "seed"))
    whole = placed.where(F.col(f"seed.w{SEED[-1]}").isNotNull())
    return whole.withColumn("seed_hash", F.xxhash64(*(F.col(f"seed.w{offset}") for offset in SEED))).drop("seed")


def surroundings(words: str, at: str) -> Column:
    """The words of all windows of ``MIN_OVERLAP`` words that hold this place."""
    back = F.least(at, F.lit(MIN_OVERLAP - 1))
    return F.slice(words, F.col(at) - back + 1, back + MIN_OVERLAP)


def most_equal_words(hits: DataFrame) -> DataFrame:
    """Add ``equal_words``: the most equal words in a window of ``MIN_OVERLAP`` aligned words around a hit.

    Null where the texts share no window of that length at this alignment.
    """
    back = F.least("at", "item_at", F.lit(MIN_OVERLAP - 1))
    reach = back + MIN_OVERLAP
    pieces = hits.withColumns(
        {
            "here": F.slice("words", F.col("at") - back + 1, reach),
            "there": F.slice("item_words", F.col("item_at") - back + 1, reach),
        }
    ).drop("words", "item_words")
    shared = F.least(F.size("here"), F.size("there"))
    long_enough = pieces.withColumn("shared", shared).where(F.col("shared") >= MIN_OVERLAP)
    equal = F.zip_with("here", "there", lambda x, y: F.when(x == y, 1).otherwise(0))
    window = F.transform(
        F.sequence(F.lit(1), F.col("shared") - MIN_OVERLAP + 1),
        lambda i: F.aggregate(F.slice("equal", i, F.lit(MIN_OVERLAP)), F.lit(0), lambda total, x: total + x),
    )
    return long_enough.withColumn("equal", equal).withColumn("equal_words", F.array_max(window)).drop("here", "there", "equal")


def find_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    item_column: str = "item_id",
    item_text_column: str = "text",
) -> DataFrame:
    """Documents that hold a passage of a benchmark item, also with a few words replaced.

    One row per document and item: ``doc_id``, ``text_hash`` (64 bits of the
    document's text, which tells documents with a null or repeated id apart),
    ``item_id`` and ``equal_words``, out of the ``MIN_OVERLAP`` of the best
    window. Case and punctuation are ignored.

    Null, empty and shorter texts on either side hold no such window and give no
    rows. Equal rows give one. Other columns are ignored.
    """
    items = benchmark.select(
        F.col(item_column).alias("item_id"), F.col(item_text_column).cast("string").alias("item_text")
    ).distinct()
    size = items.agg(F.sum(F.octet_length("item_text"))).first()[0] or 0
    passes = max(1, math.ceil(size / BLOCK_BYTES))
    items = items.withColumn("block", F.pmod(F.xxhash64("item_id", "item_text"), F.lit(passes)))
    items = store_rows(items.select("item_id", "block", plain_words(F.col("item_text")).alias("item_words")))
    texts = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).cast("string").alias("text")).select(
        "doc_id", F.xxhash64("text").alias("text_hash"), plain_words(F.col("text")).alias("words")
    )
    seeded = seed_hashes(texts, "words", "at")

    def search(block: int) -> DataFrame:
        part = items.where(F.col("block") == block).withColumn("item", F.xxhash64("item_id", "item_words"))
        around = F.xxhash64(F.least("item_at", F.lit(MIN_OVERLAP - 1)), surroundings("item_words", "item_at"))
        places = seed_hashes(part.select("item", "item_words"), "item_words", "item_at").withColumn("around", around)
        seeds = store_rows(places.groupBy("item", "seed_hash", "around").agg(F.min("item_at").alias("item_at")).drop("around"))
        place = F.least("at", F.lit(MIN_OVERLAP - 1)).alias("at")
        met = seeded.join(F.broadcast(seeds.select("seed_hash").distinct()), "seed_hash", "left_semi").select(
            "doc_id", "text_hash", "seed_hash", place, surroundings("words", "at").alias("words")
        )
        hits = met.distinct().join(F.broadcast(seeds), "seed_hash").join(F.broadcast(part), "item")
        found = most_equal_words(hits).where(F.col("equal_words") >= MIN_OVERLAP - MAX_CHANGED)
        return found.groupBy("doc_id", "text_hash", "item_id").agg(F.max("equal_words").alias("equal_words"))

    return reduce(DataFrame.unionAll, (search(block) for block in range(passes)))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The rows of ``docs``, all columns kept, whose text holds no passage of the benchmark."""
    found = find_overlaps(docs, benchmark, id_column, text_column)
    leaks = store_rows(found.select(F.col("doc_id").alias("_leak_id"), F.col("text_hash").alias("_leak_text")).distinct())
    same = docs[id_column].eqNullSafe(leaks["_leak_id"]) & (F.xxhash64(docs[text_column].cast("string")) == leaks["_leak_text"])
    return docs.join(leaks, same, "left_anti")
