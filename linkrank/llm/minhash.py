"""Near copies by word shingles: circulant MinHash, banding and exact comparison.

A text's set holds its distinct runs of five words. Two texts are linked when
the sets share at least 85 % of what they hold together, and near copies are the
connected components of these links.

**Signature.** A permutation first scatters the shingles over a circle of 2**32
places. A second permutation ranks the places, and coordinate ``k`` is the lowest
rank that the set reaches when that permutation is shifted ``k`` steps around the
circle. So two permutations give all coordinates.

**Banding.** Sets that are equal in four neighbouring coordinates share a bucket.
With 20 such bands a pair at the limit is missed once in two million times, and
more alike pairs more rarely.

**Comparison.** Equal sets are one node from the start. Around a much copied text
lie many variants, most of them too far from each other for a link, so a bucket's
pairs are never listed:

* Shingles that no other candidate holds can't be shared. A set with too many of them
  is linked to nobody.
* Each bucket compares its members with a centre, the one that shares most. Members
  linked to the centre need no second proof that they belong together.
* A member that is not linked to the centre differs from it in many shingles, and any
  partner must differ from it in much the same ones. So only members meet that have
  one of their rarest differences in common.

Every link is confirmed on the full sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkrank.llm.components import component_roots
from linkrank.llm.words import Texts, hash_words, slices
from linkrank.session import store_rows

SHINGLE_WORDS = 5
#: Links need this share of the united sets in common, in percent.
MIN_PERCENT = 85
BANDS, BAND_ROWS = 20, 4
COORDINATES = BANDS * BAND_ROWS
#: The second permutation moves this many places from one coordinate to the next.
SHIFT = (1 << 32) // COORDINATES
#: Values worked on at once, few enough for the processor's cache.
CHUNK = 1 << 14
#: Bytes of text handled at once.
SLICE_BYTES = 1 << 20
#: Partners that one task compares a text with, before they are shared among tasks.
SLICE_ROWS = 1000


def scramble(values: np.ndarray, first: int, second: int) -> np.ndarray:
    """A permutation of the 32-bit integers, chosen by two odd numbers."""
    mixed = (values ^ (values >> np.uint32(16))) * np.uint32(first)
    mixed ^= mixed >> np.uint32(13)
    mixed *= np.uint32(second)
    mixed ^= mixed >> np.uint32(16)
    return mixed


def shingle_sets(texts: Texts, length: int) -> list[np.ndarray]:
    """Each text's distinct shingles as sorted 64-bit hashes; fewer words form one shingle, none an empty set."""
    hashes, bounds = hash_words(texts)
    mixed = np.full(max(0, len(hashes) - length + 1), length, np.uint64)
    for place in range(length if len(mixed) else 0):
        mixed = (mixed ^ hashes[place : place + len(mixed)]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    sets = []
    for first, last in zip(bounds[:-1], bounds[1:], strict=True):
        if last - first >= length:
            ordered = np.sort(mixed[first : last - length + 1])
            sets.append(ordered[np.r_[True, ordered[1:] != ordered[:-1]]])
        else:
            sets.append(np.array([xxhash.xxh3_64_intdigest(hashes[first:last])] if last > first else [], np.uint64))
    return sets


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """One row of coordinates for each of the sets, none of which is empty."""
    lowest = np.full((len(sets), COORDINATES), 0xFFFFFFFF, np.uint32)
    if not sets:
        return lowest
    places = scramble(np.concatenate(sets).astype(np.uint32), 0x7FEB352D, 0x846CA68B)
    starts = np.cumsum([0, *map(len, sets[:-1])])
    for begin in range(0, len(places), CHUNK):
        part = places[begin : begin + CHUNK]
        first = np.searchsorted(starts, begin, side="right") - 1
        last = np.searchsorted(starts, begin + len(part))
        cuts = np.maximum(starts[first:last] - begin, 0)
        for k in range(COORDINATES):
            ranks = scramble(part + np.uint32(k * SHIFT), 0x85EBCA6B, 0xC2B2AE35)
            np.minimum(lowest[first:last, k], np.minimum.reduceat(ranks, cuts), out=lowest[first:last, k])
    return lowest


def band_keys(lowest: np.ndarray) -> np.ndarray:
    """A 64-bit key for each band of every signature."""
    keys = np.broadcast_to(np.arange(1, BANDS + 1, dtype=np.uint64), (len(lowest), BANDS)).copy()
    for row in range(BAND_ROWS):
        keys = (keys ^ lowest[:, row::BAND_ROWS]) * np.uint64(0x9E3779B97F4A7C15)
        keys ^= keys >> np.uint64(32)
    return keys.view(np.int64)


def list_column(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Consecutive runs of ``values`` with these sizes as lists."""
    return pa.ListArray.from_arrays(np.r_[0, np.cumsum(sizes)].astype(np.int32), pa.array(values))


def signature_rows(length: int):
    """The Arrow function that describes every text's set: its size, a key of 128 bits and the bands."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in slices(batches, "text", SLICE_BYTES):
            sets = shingle_sets(texts, length)
            sizes = np.array([len(one) for one in sets], np.int64)
            yield pa.RecordBatch.from_arrays(
                [
                    rows.column("doc_id"),
                    rows.column("text_hash"),
                    pa.array(sizes),
                    pa.array([xxhash.xxh3_128_digest(one) if len(one) else None for one in sets], pa.binary()),
                    list_column(band_keys(signatures([one for one in sets if len(one)])).ravel(), (sizes > 0) * BANDS),
                ],
                names=["doc_id", "text_hash", "n_shingles", "set_key", "bands"],
            )

    return run


def set_rows(length: int):
    """The Arrow function that returns every text's full set."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in slices(batches, "text", SLICE_BYTES):
            sets = shingle_sets(texts, length)
            flat = np.concatenate(sets).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [rows.column("node"), list_column(flat, np.array([len(one) for one in sets]))], names=["node", "shingles"]
            )

    return run


def full_sets(slim: DataFrame, nodes: DataFrame, length: int) -> DataFrame:
    """``(node, shingles)`` for these nodes, each read again from one text that has its set."""
    wanted = nodes.select("node", F.col("source.doc_id").alias("_id"), F.col("source.text_hash").alias("_hash"))
    same = (slim["text_hash"] == wanted["_hash"]) & slim["doc_id"].eqNullSafe(wanted["_id"])
    texts = slim.join(wanted, same).select("node", "text").dropDuplicates(["node"])
    return texts.mapInArrow(set_rows(length), "node bigint, shingles array<bigint>")


def alike(percent: int, size: Column, other_size: Column, common: Column) -> Column:
    """Whether two sets of these sizes with ``common`` shingles in common are alike enough."""
    return (100 + percent) * common >= percent * (size + other_size)


def side_by_side(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs ``(node, other)`` with the full sets of both, ``shingles`` and ``theirs``.

    A text that is ``other`` in very many pairs is copied, so that several tasks compare it.
    """
    shares = pairs.groupBy("other").agg(F.ceil(F.count("*") / SLICE_ROWS).cast("int").alias("shares"))
    dealt = sets.withColumnRenamed("node", "other").join(shares, "other")
    each = F.explode(F.sequence(F.lit(0), F.col("shares") - 1)).alias("share")
    others = dealt.select("other", F.col("shingles").alias("theirs"), each)
    keyed = pairs.join(shares, "other").withColumn("share", F.pmod(F.hash("node"), "shares")).drop("shares")
    return keyed.join(sets, "node").join(others, ["other", "share"]).drop("share")


def reachable_members(sets: DataFrame, members: DataFrame, nodes: DataFrame, percent: int) -> DataFrame:
    """``(bucket, node, size, shared)`` without the members that can't be linked to anyone.

    ``shared`` counts the shingles that at least one other candidate holds too.
    """
    held = sets.select("node", F.explode("shingles").alias("shingle"))
    alone = held.groupBy("shingle").agg(F.count("*").alias("n"), F.min("node").alias("node")).where("n = 1")
    own = alone.groupBy("node").agg(F.count("*").alias("own"))
    sized = nodes.select("node", F.col("n_shingles").alias("size")).join(own, "node", "left")
    shared = sized.select("node", "size", (F.col("size") - F.coalesce("own", F.lit(0))).alias("shared"))
    return members.join(shared.where(100 * F.col("shared") >= percent * F.col("size")), "node")


def compare_with_centres(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Each member beside its buckets' centres: ``(other, node, size, other_size, linked, differences)``.

    ``other`` is the centre, the member with the largest part of its set in common with
    others, and ``differences`` are the shingles that only one of the two holds.
    """
    best = F.max_by("node", F.struct(F.col("shared") / F.col("size"), "size", "node"))
    centres = members.groupBy("bucket").agg(best.alias("other"))
    pairs = store_rows(members.join(centres, "bucket").where("node != other").select("node", "other").distinct())
    size, other_size = F.size("shingles"), F.size("theirs")
    return side_by_side(pairs, sets).select(
        "other",
        "node",
        size.alias("size"),
        other_size.alias("other_size"),
        alike(percent, size, other_size, F.size(F.array_intersect("shingles", "theirs"))).alias("linked"),
        F.concat(F.array_except("shingles", "theirs"), F.array_except("theirs", "shingles")).alias("differences"),
    )


def pairs_around_centres(compared: DataFrame, roots: DataFrame, percent: int) -> DataFrame:
    """Pairs of members that may be linked though no link connects them yet.

    Let ``d`` be a member's number of differences from a centre. If it is linked to a
    member that the centre isn't linked to, they have more than half of
    ``d + (centre's size - own size) * (100 - percent) / (100 + percent)`` differences in
    common. However the differences are ordered, one of these then lies among the first
    ``d`` less that half. With the rarest first, hardly anyone else has it.
    """
    crowded = compared.groupBy("other").agg(F.count("*").alias("n"), F.min("linked").alias("all_linked"))
    crowded = crowded.where("n > 1 and not all_linked").select("other")
    rows = compared.join(crowded, "other").select("*", F.explode("differences").alias("difference")).drop("differences")
    rarity = rows.groupBy("other", "difference").agg(F.count("*").alias("holders"))
    rare = rows.join(rarity, ["other", "difference"])
    ordered = rare.groupBy("other", "node").agg(
        F.first("size").alias("size"),
        F.first("other_size").alias("other_size"),
        F.first("linked").alias("linked"),
        F.sort_array(F.collect_list(F.struct("holders", "difference"))).alias("differences"),
    )
    placed = store_rows(ordered.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node")))
    half = F.expr(f"floor((size(differences) * {100 + percent} + (other_size - size) * {100 - percent}) / {2 * (100 + percent)})")
    first = F.slice("differences", F.lit(1), F.greatest(F.lit(0), F.size("differences") - half.cast("int")))

    def shared(differences: str | Column) -> Column:
        return F.filter(differences, lambda difference: difference["holders"] > 1)

    def keyed(members: DataFrame, differences: str | Column, name: str) -> DataFrame:
        named = members.select(
            F.col("other").alias("centre"),
            F.struct("node", "root", "size", F.size("differences").alias("d"), F.size(shared("differences")).alias("common")).alias(name),
            F.explode(shared(differences)).alias("difference"),
        )
        return named.withColumn("difference", F.col("difference.difference"))

    left = keyed(placed.where("not linked"), "differences", "a")
    right = keyed(placed, first, "b")
    # What two members have in common of their differences must make up for all but the difference allowed between them.
    near = F.expr(f"(a.d + b.d - 2 * least(a.common, b.common)) * {100 + percent} <= {100 - percent} * (a.size + b.size)")
    met = left.join(right, ["centre", "difference"]).where((F.col("a.root") != F.col("b.root")) & near)
    met = met.select(F.col("a.node").alias("node"), F.col("b.node").alias("other"))
    return met.select(F.greatest("node", "other").alias("node"), F.least("node", "other").alias("other")).distinct()


def shingle_links(slim: DataFrame, nodes: DataFrame, length: int, percent: int) -> DataFrame:
    """``(node, root)`` for every set that is linked to others and is not the first of its component."""
    probes = nodes.select("node", F.explode("bands").alias("bucket"))
    met = probes.groupBy("bucket").count().where("count > 1")
    members = store_rows(probes.join(met, "bucket", "left_semi"))
    candidates = nodes.join(members.select("node").distinct(), "node", "left_semi")
    sets = store_rows(full_sets(slim, candidates, length))
    reachable = store_rows(reachable_members(sets, members, nodes, percent))
    compared = store_rows(compare_with_centres(reachable, sets, percent), "zstd")
    links = compared.where("linked").select("node", "other")
    roots = component_roots(links)
    pairs = store_rows(pairs_around_centres(compared, roots, percent))
    common = F.size(F.array_intersect("shingles", "theirs"))
    more = side_by_side(pairs, sets).where(alike(percent, F.size("shingles"), F.size("theirs"), common))
    more = store_rows(more.select("node", "other"))
    return roots if more.isEmpty() else component_roots(links.unionAll(more))


def shingle_copies(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    min_percent: int = MIN_PERCENT,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Group documents whose shingle sets are alike, directly or over others.

    One row per input row: ``doc_id``, ``n_shingles`` (size of its set),
    ``component_id`` (the smallest id of its group) and ``kept``, true where
    both ids are equal.

    ASCII capitals are folded. A text of fewer words than a shingle is one shingle.
    Null texts and texts without words have an empty set and are linked with
    nothing, not even each other. Repeated rows have equal results. Null ids are a
    ``component_id`` only if the whole group has none. An empty table stays empty.
    """
    slim = docs.select(F.col(id_column).cast("bigint").alias("doc_id"), F.col(text_column).cast("string").alias("text"))
    slim = slim.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
    schema = "doc_id bigint, text_hash bigint, n_shingles bigint, set_key binary, bands array<bigint>"
    rows = store_rows(slim.mapInArrow(signature_rows(shingle_words), schema))
    sets = rows.where("n_shingles > 0").groupBy("set_key").agg(
        F.min(F.struct("doc_id", "text_hash")).alias("source"),
        F.min("doc_id").alias("lowest"),
        F.min(F.struct("n_shingles", "bands")).alias("set"),
    )
    nodes = store_rows(sets.select(F.monotonically_increasing_id().alias("node"), "set_key", "source", "lowest", "set.*"))
    roots = shingle_links(slim, nodes, shingle_words, min_percent)
    placed = nodes.join(roots, "node", "left").select("set_key", "lowest", F.coalesce("root", "node").alias("root"))
    groups = placed.groupBy("root").agg(F.min("lowest").alias("group_id"))
    ids = store_rows(placed.join(groups, "root").select("set_key", "group_id"))
    component = F.when(F.col("n_shingles") > 0, F.col("group_id")).otherwise(F.col("doc_id"))
    found = rows.join(ids, "set_key", "left").select("doc_id", "n_shingles", component.alias("component_id"))
    return found.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
