"""Sharding by extendible hashing.

A directory is indexed by the first bits of a hash of the document id. All
documents start in one shard; only a shard over its byte limit is split, on the
next bit, until every shard fits. Shards that fit early keep a short prefix, so
their documents never move when others split.

Sizes are counted by Spark for all prefixes of some depth at once. Prefixes
that are too large even there are counted again a few bits deeper, over their
own documents only.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkrank.session import store_rows

#: Bits of the hash that come from the id; the rest tell copies of one id apart.
ID_BITS = 40
#: Splitting stops here: rows that still share a shard have equal keys.
MAX_DEPTH = 63
#: How many bits deeper than an even split each count looks.
EXTRA_BITS = 4
#: Shards up to which the directory is broadcast (about 50 bytes each).
BROADCAST_SHARDS = 500_000


def hash_key(id_column: str) -> Column:
    """64 bits: the id's hash, then bits from the row's place so that a repeated id can be split too."""
    low = F.lit((1 << (64 - ID_BITS)) - 1)
    by_row = F.xxhash64(F.monotonically_increasing_id())
    return F.xxhash64(F.col(id_column)).bitwiseAND(F.bitwise_not(low)).bitwiseOR(by_row.bitwiseAND(low))


def prefix(key: Column, depth: int) -> Column:
    """The first ``depth`` bits of a 64-bit key as a number; depth 0 gives 0."""
    return F.shiftrightunsigned(key, 64 - depth) if depth else F.lit(0).cast("bigint")


def split_prefixes(sizes: DataFrame, top: int, depth: int, max_bytes: int) -> DataFrame:
    """The first prefixes, going down from ``top`` bits, that fit; or the deepest ones, fit or not.

    ``sizes`` is ``(prefix, bytes, n_rows)`` for all prefixes of ``depth`` bits.
    A single row cannot be split, so it fits whatever its size.
    """
    levels = F.explode(F.sequence(F.lit(top), F.lit(depth))).alias("depth")
    up = sizes.select("prefix", "bytes", "n_rows", levels)
    nodes = store_rows(
        up.groupBy("depth", F.expr(f"shiftright(prefix, {depth} - depth)").alias("prefix"))
        .agg(F.sum("bytes").alias("bytes"), F.sum("n_rows").alias("n_rows"))
        .withColumn("fits", (F.col("bytes") <= max_bytes) | (F.col("n_rows") <= 1))
    )
    crowded = nodes.where(f"not fits and depth < {depth}").select(
        (F.col("depth") + 1).alias("depth"), F.explode(F.array(F.col("prefix") * 2, F.col("prefix") * 2 + 1)).alias("prefix")
    )
    below = nodes.join(crowded, ["depth", "prefix"], "left_semi").where(f"fits or depth = {depth}")
    return below.union(nodes.where(f"depth = {top} and (fits or depth = {depth})"))


def shard_directory(keyed: DataFrame, max_bytes: int) -> DataFrame:
    """``(depth, prefix, bytes, n_rows)`` of every shard, from rows of ``(key, bytes)``."""
    total = keyed.agg(F.sum("bytes")).first()[0] or 0
    depth = min(MAX_DEPTH, max(0, math.ceil(math.log2(max(1, total / max_bytes)))) + EXTRA_BITS)
    top, rest, shards = 0, keyed, None
    while True:
        counted = rest.groupBy(prefix(F.col("key"), depth).alias("prefix")).agg(
            F.sum("bytes").alias("bytes"), F.count("*").alias("n_rows")
        )
        nodes = store_rows(split_prefixes(counted, top, depth, max_bytes))
        done = nodes.where("fits") if depth < MAX_DEPTH else nodes
        shards = done if shards is None else shards.union(done)
        crowded = nodes.where("not fits").select(F.col("prefix").alias("crowded"))
        if depth == MAX_DEPTH or crowded.isEmpty():
            return shards.select("depth", "prefix", "bytes", "n_rows")
        rest = rest.join(crowded, prefix(F.col("key"), depth) == F.col("crowded"), "left_semi")
        top, depth = depth, min(MAX_DEPTH, depth + 2 * EXTRA_BITS)


def assign_shards(docs: DataFrame, max_bytes: int, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Add ``shard`` (``b`` and the hash bits that the shard owns) and ``shard_bytes`` to every row.

    A shard's texts take at most ``max_bytes`` UTF-8 bytes, unless one text
    alone takes more; that text then has a shard to itself. Rows with a null id
    hash alike but are told apart by their place, as repeated rows are. A null
    text takes no bytes. Input columns named like the new ones are replaced; an
    empty table stays empty.
    """
    size = F.coalesce(F.octet_length(F.col(text_column).cast("string")), F.lit(0)).cast("bigint")
    # Keys depend on where a row lies, so they are drawn once and stored: sizes and shards see the same ones.
    rows = store_rows(docs.drop("shard", "shard_bytes").withColumn("_key", hash_key(id_column)), "zstd")
    keyed = rows.select(F.col("_key").alias("key"), size.alias("bytes"))
    directory = store_rows(
        shard_directory(keyed, max_bytes).select(
            F.col("depth").alias("_depth"),
            F.col("prefix").alias("_prefix"),
            F.concat(F.lit("b"), F.when(F.col("depth") > 0, F.expr("lpad(bin(prefix), depth, '0')")).otherwise("")).alias("shard"),
            F.col("bytes").alias("shard_bytes"),
        )
    )
    depths = sorted(row[0] for row in directory.select("_depth").distinct().collect())
    if directory.count() <= BROADCAST_SHARDS:
        directory = F.broadcast(directory)
    # Exactly one prefix of a key, over the depths in use, is in the directory.
    probes = F.array(*(F.struct(F.lit(d).alias("_depth"), prefix(F.col("_key"), d).alias("_prefix")) for d in depths or [0]))
    probed = rows.select("*", F.inline(probes))
    return probed.join(directory, ["_depth", "_prefix"]).drop("_depth", "_prefix", "_key")


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write each shard as one Parquet file in its own ``shard=`` folder of ``path``."""
    sharded.repartition("shard").write.partitionBy("shard").parquet(path)
