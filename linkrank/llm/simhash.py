"""Near copies by SimHash fingerprints and a generalised pigeonhole search.

A fingerprint has 64 bits, each the majority of that bit over the hashes of the
text's word shingles. Texts are linked when at most ``MAX_BITS`` bits differ,
and near copies are the connected components of these links.

**Probe.** The bits are grouped into partitions, correlated bits together, and
each partition gets its own threshold. If the thresholds add up to ``MAX_BITS``
less the number of partitions plus one, two linked fingerprints agree within the
threshold in at least one partition. Dynamic programming over the partitions
finds the thresholds with the fewest expected probes and candidates, from bit
statistics of all fingerprints. The same holds for the bits outside the partition
in which two fingerprints agree, so these are partitioned and probed once more
together with it. This keeps chance meetings rare among very many fingerprints.
A fingerprint that meets no other one has no link and is done.

**Verify.** Two fingerprints differ in at most two bits exactly if some 64-bit
number is within one bit of both. Every candidate therefore names the 65 numbers
within one bit of it. At most 65 fingerprints share a number, so links come from
groups of bounded size, however many near copies there are.

Equal fingerprints are one row in all of this; documents join at the end.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.llm.components import component_roots
from linkrank.llm.words import slices
from linkrank.session import store_rows

BITS = 64
MAX_BITS = 2
SHINGLE_WORDS = 3
HASH_SEED = 42
#: Numbers within one bit of a fingerprint: what verifying one candidate costs.
BALL = BITS + 1


def shingle_hashes(text: str, length: int) -> list[int]:
    """Hashes of all runs of ``length`` words; a shorter text is one run, no words give none."""
    words = text.encode().lower().split()
    runs = zip(*(words[i:] for i in range(length)), strict=False) if len(words) > length else [words] if words else []
    return list(map(xxhash.xxh64_intdigest, map(b" ".join, runs), repeat(HASH_SEED)))


def fingerprint_rows(length: int):
    """The Arrow function that computes the fingerprint of every text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, _ in slices(batches, "text"):
            prints = np.zeros(rows.num_rows, np.uint64)
            for i, text in enumerate(rows.column("text").to_pylist()):
                hashes = np.array(shingle_hashes(text or "", length), np.uint64)
                set_bits = sum(
                    np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
                    for part in np.split(hashes, range(1 << 16, len(hashes), 1 << 16))
                )
                prints[i] = np.packbits(2 * set_bits > len(hashes), bitorder="little").view(np.uint64)[0]
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), rows.column("text_hash"), pa.array(prints.view(np.int64))],
                names=["doc_id", "text_hash", "fingerprint"],
            )

    return run


def bit_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each two bits are set together in a task's fingerprints."""
    together = np.zeros((BITS, BITS))
    for batch in batches:
        prints = np.ascontiguousarray(batch.column(0).to_numpy(zero_copy_only=False))
        bits = np.unpackbits(prints.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").astype(np.float32)
        together += bits.T @ bits
    first, second = np.divmod(np.arange(BITS * BITS), BITS)
    yield pa.RecordBatch.from_pydict({"first": first, "second": second, "n": together.ravel().astype(np.int64)})


def correlations(together: np.ndarray, n: int) -> np.ndarray:
    """How strongly each two bits are related, from 0 to 1."""
    share = together.diagonal() / n
    spread = np.sqrt(np.maximum(share * (1 - share), 1e-9))
    return np.abs((together / n - np.outer(share, share)) / np.outer(spread, spread))


def group_bits(bits: list[int], related: np.ndarray, parts: int) -> list[list[int]]:
    """Split the bits into ``parts`` groups of like size, each grown by its most correlated bits."""
    left, groups = set(bits), []
    for part in range(parts):
        size = len(left) // (parts - part)
        group: list[int] = []
        while len(group) < size:
            near = group or sorted(left)
            group.append(min(left, key=lambda b: (-related[b, near].sum(), b)))
            left.remove(group[-1])
        groups.append(sorted(group))
    return groups


def meeting_chance(group: list[int], share: np.ndarray, threshold: int) -> float:
    """The chance that two fingerprints differ in at most ``threshold`` bits of a group."""
    near = np.zeros(threshold + 1)
    near[0] = 1.0
    for differ in (2 * share * (1 - share))[group]:
        near = near * (1 - differ) + np.r_[0.0, near[:-1]] * differ
    return float(near.sum())


def expected_cost(group: list[int], share: np.ndarray, n: float, threshold: int) -> float:
    """Rows per fingerprint for probing a partition and verifying who meets one of ``n`` others there.

    Threshold -1 leaves the partition out.
    """
    if threshold < 0:
        return 0.0
    return math.comb(len(group), threshold) + BALL * min(1.0, n * meeting_chance(group, share, threshold))


def allot_thresholds(groups: list[list[int]], share: np.ndarray, n: float) -> tuple[float, list[int]]:
    """The cheapest thresholds of at least -1 that add up to ``MAX_BITS - len(groups) + 1``."""
    best: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
    for group in groups:
        options = [
            (total + threshold, (cost + expected_cost(group, share, n, threshold), [*chosen, threshold]))
            for total, (cost, chosen) in best.items()
            for threshold in range(-1, MAX_BITS + 1)
        ]
        best = {total: min(option for t, option in options if t == total) for total in {t for t, _ in options}}
    return best[MAX_BITS - len(groups) + 1]


def partition(bits: list[int], related: np.ndarray, share: np.ndarray, n: float) -> list[tuple[list[int], int]]:
    """The cheapest partitions of these bits with their thresholds, without those left out."""
    plans = []
    for parts in range(1, MAX_BITS + 2):
        groups = group_bits(bits, related, parts)
        cost, thresholds = allot_thresholds(groups, share, n)
        plans.append((cost, [(g, t) for g, t in zip(groups, thresholds, strict=True) if t >= 0]))
    return min(plans)[1]


def plan_probes(prints: DataFrame) -> list[int]:
    """Masks to probe with: two linked fingerprints are equal under at least one of them."""
    counted = prints.select("fingerprint").mapInArrow(bit_counts, "first bigint, second bigint, n bigint")
    together = np.zeros((BITS, BITS))
    for first, second, n in counted.groupBy("first", "second").agg(F.sum("n")).collect():
        together[first, second] = n
    n = max(1, prints.count())
    related, share = correlations(together, n), together.diagonal() / n
    masks = set()
    for group, threshold in partition(list(range(BITS)), related, share, n):
        # Only those who met in the first partition are left to be told apart.
        met = n * meeting_chance(group, share, threshold)
        rest = partition([b for b in range(BITS) if b not in group], related, share, met)
        inner = [mask for other, most in rest for mask in probe_masks(other, most)]
        masks |= {outer | mask for outer in probe_masks(group, threshold) for mask in inner}
    return sorted(masks)


def signed(number: int) -> int:
    """The 64 bits of a number as Spark's signed integer."""
    return number - (1 << BITS) if number >> (BITS - 1) else number


def probe_masks(group: list[int], threshold: int) -> list[int]:
    """Masks that keep a partition but for ``threshold`` of its bits.

    Two fingerprints agree within the threshold exactly if they are equal under one of the masks.
    """
    whole = sum(1 << b for b in group)
    masks = [whole]
    for _ in range(threshold):
        masks = sorted({mask & ~(1 << b) for mask in masks for b in group if mask >> b & 1})
    return masks


def candidates(prints: DataFrame) -> DataFrame:
    """The fingerprints that meet another one in some partition."""
    probes = F.array(
        *(
            F.struct(F.lit(number).alias("mask"), F.col("fingerprint").bitwiseAND(F.lit(signed(mask))).alias("kept"))
            for number, mask in enumerate(plan_probes(prints))
        )
    )
    probed = prints.select("fingerprint", F.inline(probes))
    met = probed.groupBy("mask", "kept").count().where("count > 1").drop("count")
    return probed.join(met, ["mask", "kept"], "left_semi").select("fingerprint").distinct()


def verified_links(prints: DataFrame) -> DataFrame:
    """Edges ``(node, other)`` that connect all fingerprints within two bits of each other."""
    ball = F.array(F.col("fingerprint"), *(F.col("fingerprint").bitwiseXOR(F.lit(signed(1 << b))) for b in range(BITS)))
    near = prints.select("fingerprint", F.explode(ball).alias("centre"))
    groups = near.groupBy("centre").agg(F.collect_list("fingerprint").alias("members")).where(F.size("members") > 1)
    return groups.select(F.array_min("members").alias("node"), F.explode("members").alias("other")).where("node != other").distinct()


def near_copies(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Group documents whose fingerprints are linked, directly or over others.

    One row per input row: ``doc_id``, ``fingerprint`` (16 hex digits),
    ``component_id`` (the smallest id of its group), ``text_hash`` (64 bits of
    the text) and ``stays``, true for one document of each group: the one with
    the smallest id, and of its texts the one with the smallest hash.

    ASCII capitals are folded. A text without words, null included, has
    fingerprint zero and is linked like any other. Rows equal in id and text
    have equal results. Null ids count as smallest for ``stays`` and are never a
    ``component_id`` unless the whole group has none. An empty table stays empty.
    """
    slim = docs.select(F.col(id_column).cast("bigint").alias("doc_id"), F.col(text_column).cast("string").alias("text"))
    keyed = slim.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
    rows = store_rows(keyed.mapInArrow(fingerprint_rows(shingle_words), "doc_id bigint, text_hash bigint, fingerprint bigint"))
    prints = store_rows(rows.select("fingerprint").distinct())
    links = verified_links(store_rows(candidates(prints)))
    roots = component_roots(links).select(F.col("node").alias("fingerprint"), "root")
    grouped = store_rows(rows.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint")))
    firsts = store_rows(
        grouped.groupBy("root").agg(
            F.min("doc_id").alias("component_id"), F.min(F.struct("doc_id", "text_hash")).alias("first")
        )
    )
    return grouped.join(firsts, "root").select(
        "doc_id",
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
        "text_hash",
        (F.struct("doc_id", "text_hash").eqNullSafe(F.col("first"))).alias("stays"),
    )


def drop_near_copies(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """The rows of ``docs``, all columns kept, with one document of each group of near copies."""
    found = near_copies(docs, shingle_words, id_column, text_column)
    keys = found.select(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"), "stays")
    gone = store_rows(keys.where("not stays").drop("stays").distinct())
    again = store_rows(keys.where("stays").groupBy("_id", "_hash").count().where("count > 1").drop("count"))
    text_hash = F.xxhash64(docs[text_column].cast("string"))

    def same(keys: DataFrame):
        return docs[id_column].cast("bigint").eqNullSafe(keys["_id"]) & (text_hash == keys["_hash"])

    kept = docs.join(gone, same(gone), "left_anti")
    if again.isEmpty():
        return kept
    # Rows equal in id and text all stay up to here; one of each is enough.
    once = kept.join(again, same(again), "left_semi").dropDuplicates([id_column, text_column])
    return kept.join(again, same(again), "left_anti").unionAll(once)
