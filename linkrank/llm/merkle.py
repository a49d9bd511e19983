"""A dataset manifest as a Merkle tree that keeps every version of itself.

Each row of a table is a leaf. The leaves of a group, in ascending order of their
id, form a tree in which every 16 neighbours have one parent, and the groups' roots
form the tree above them. A node is the SHA-256 digest of its children's digests,
written in hexadecimal and joined, so the root stands for all rows.

A changed row makes a new version of the tree. It shares all nodes with the original
but the changed leaf's ancestors, which are copied. So a version costs one node for
each level, and comparing its root with the manifest's tells whether the row is sound.

Nodes are dealt to tasks in aligned blocks of 4096, which hold whole subtrees of
three levels. Blocks are reduced to their tops until one node is left. On the way
back every block learns what lies beside the path from its top to the root. With
that it takes the versions of its own leaves all the way up, so neither a large
group nor very many versions of one tree meet in one task.
"""

from __future__ import annotations

from collections.abc import Callable
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkrank.operators.numbering import number_rows
from linkrank.session import store_rows

FANOUT = 16
BLOCK_LEVELS = 3
BLOCK = FANOUT**BLOCK_LEVELS

NODES = "tree bigint, n bigint, position bigint, digest string"
#: What lies left and right of a path, level by level.
PATH = "array<struct<left:string,right:string>>"
PATH_TYPE = pa.list_(pa.struct([("left", pa.string()), ("right", pa.string())]))
Path = list[dict[str, str]]


def record_digest(columns: list[Column]) -> Column:
    """The digest of a row: each value as text behind its length in bytes and a colon, null as a dash."""
    texts = [column.cast("string") for column in columns]
    parts = [F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")) for text in texts]
    return F.sha2(F.concat(*parts), 256)


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def climb(nodes: list[str], whole: bool) -> list[list[str]]:
    """All levels above neighbouring nodes: up to a single root if they are the whole tree, else a block's."""
    levels = [nodes]
    while len(levels[-1]) > 1 if whole else len(levels) <= BLOCK_LEVELS:
        below = levels[-1]
        levels.append([digest("".join(below[i : i + FANOUT])) for i in range(0, len(below), FANOUT)])
    return levels


def path_up(levels: list[list[str]], i: int) -> Path:
    """The nodes beside the path from node ``i`` of the lowest level to the top."""
    path = []
    for level in levels[:-1]:
        first = i - i % FANOUT
        path.append({"left": "".join(level[first:i]), "right": "".join(level[i + 1 : first + FANOUT])})
        i //= FANOUT
    return path


def copied_ancestors(node: str, path: Path) -> list[str]:
    """The ancestors of a new version, lowest first; everything beside the path is shared."""
    copies = []
    for beside in path:
        node = digest(beside["left"] + node + beside["right"])
        copies.append(node)
    return copies


def in_order(block: pa.Table) -> tuple[pa.Table, list[list[str]]]:
    """A block's nodes by position, and the levels above them."""
    ordered = block.sort_by("position")
    return ordered, climb(ordered.column("digest").to_pylist(), ordered.column("n")[0].as_py() <= BLOCK)


def block_top(block: pa.Table) -> pa.Table:
    """The node that a block is reduced to."""
    ordered, levels = in_order(block)
    tree, n, position = (ordered.column(name)[0].as_py() for name in ("tree", "n", "position"))
    row = {"tree": tree, "n": -(-n // BLOCK), "position": position // BLOCK, "digest": levels[-1][0]}
    return pa.Table.from_pylist([row], pa.schema([(k, pa.string() if k == "digest" else pa.int64()) for k in row]))


def node_paths(block: pa.Table, above: pa.Table) -> pa.Table:
    """The path of each of a block's nodes up to the root, given the path of the block's top."""
    ordered, levels = in_order(block)
    rest = above.column("path")[0].as_py()
    paths = [path_up(levels, i) + rest for i in range(ordered.num_rows)]
    return ordered.select(["tree", "position"]).append_column("path", pa.array(paths, PATH_TYPE))


def leaf_versions(block: pa.Table, above: pa.Table) -> pa.Table:
    """Each leaf's proof, and the version of the tree that its current state leads to."""
    ordered, levels = in_order(block)
    rest = above.column("path")[0].as_py()
    rest_text = "".join(beside["left"] + beside["right"] for beside in rest)
    proofs, folded, copies = [], [], []
    for i, changed in enumerate(ordered.column("changed").to_pylist()):
        path = path_up(levels, i)
        proofs.append(digest("".join(beside["left"] + beside["right"] for beside in path) + rest_text))
        node = changed or levels[0][i]
        ancestors = copied_ancestors(node, path + rest)
        folded.append(ancestors[-1] if ancestors else node)
        copies.append(ancestors if changed else None)
    result = ordered.select(["tree", "doc_id", "digest"])
    result = result.append_column("proof_sha256", pa.array(proofs, pa.string()))
    result = result.append_column("folded_root", pa.array(folded, pa.string()))
    return result.append_column("copied_nodes", pa.array(copies, pa.list_(pa.string())))


def in_blocks(nodes: DataFrame):
    return nodes.withColumn("block", F.expr(f"position div {BLOCK}")).groupBy("tree", "block")


def with_paths(nodes: DataFrame, paths: DataFrame, function: Callable[[pa.Table, pa.Table], pa.Table], schema: str) -> DataFrame:
    """Apply ``function`` to every block of ``nodes`` and the path of its top."""
    return in_blocks(nodes).cogroup(paths.groupBy("tree", "position")).applyInArrow(function, schema)


def reduce_blocks(nodes: DataFrame) -> list[DataFrame]:
    """The node tables from ``nodes`` upwards, each made of the tops of the blocks of the one before."""
    stages = [nodes, store_rows(in_blocks(nodes.select("tree", "n", "position", "digest")).applyInArrow(block_top, NODES))]
    while not (open_trees := stages[-1].where("n > 1")).isEmpty():
        stages.append(store_rows(in_blocks(open_trees).applyInArrow(block_top, NODES)))
    return stages


def tree_tops(stages: list[DataFrame]) -> DataFrame:
    """``(tree, digest)``: the root of every tree."""
    tops = stages[1].where("n = 1")
    for stage in stages[2:]:
        tops = tops.unionAll(stage.where("n = 1"))
    return tops.select("tree", "digest")


def paths_down(stages: list[DataFrame], top_paths: DataFrame) -> DataFrame:
    """``(tree, position, path)`` for the tops of the lowest blocks, given the paths ``(tree, path)`` of the trees' roots."""
    known = None
    for stage in reversed(stages[1:]):
        done = stage.where("n = 1").join(top_paths, "tree").select("tree", "position", "path")
        if known is not None:
            done = done.unionAll(with_paths(stage.where("n > 1"), known, node_paths, f"tree bigint, position bigint, path {PATH}"))
        known = store_rows(done)
    return known


def manifest_versions(leaves: DataFrame) -> DataFrame:
    """Build the tree over ``leaves`` and follow the version that each leaf leads to.

    ``leaves`` has ``doc_id`` and ``source`` (the group), ``leaf`` (a digest) and
    ``changed`` (the digest of the row's changed state, else null). Returns for each
    leaf ``doc_id``, ``leaf``, its group's ``subroot`` and the ``root`` of the manifest,
    ``proof_sha256`` (the digest of all nodes beside its path, level by level),
    ``folded_root`` (the root of its version), ``verified`` (whether that is the root)
    and ``copied_nodes`` (the ancestors that a changed leaf's version does not share).

    Rows without a source form a group of their own, before the others. Rows without
    an id come first in their group, and rows that share an id follow each other in
    order of their digests. An empty table has no tree and no rows.
    """
    order = [F.asc_nulls_first("source"), F.asc_nulls_first("doc_id"), F.asc("leaf")]
    rows = number_rows(store_rows(leaves.select("doc_id", "source", "leaf", "changed")), order)
    # A group goes by the position of its first leaf.
    groups = rows.groupBy("source").agg(F.min("position").alias("tree"), F.count("*").alias("n"))
    groups = groups.withColumnRenamed("source", "group_source")
    placed = store_rows(
        rows.join(groups, F.col("source").eqNullSafe(F.col("group_source"))).select(
            "tree", "n", (F.col("position") - F.col("tree")).alias("position"), F.col("leaf").alias("digest"), "doc_id", "changed"
        )
    )
    group_stages = reduce_blocks(placed)
    subroots = store_rows(number_rows(tree_tops(group_stages), [F.asc("tree")]))
    n_groups = subroots.count()
    top_nodes = subroots.select(
        F.lit(0).cast("bigint").alias("tree"),
        F.lit(n_groups).cast("bigint").alias("n"),
        (F.col("position") - 1).alias("position"),
        "digest",
    )
    top_stages = reduce_blocks(top_nodes)
    root = tree_tops(top_stages).select("tree", F.col("digest").alias("root"))
    above = paths_down(top_stages, root.select("tree", F.expr(f"cast(array() as {PATH})").alias("path")))
    subroot_paths = with_paths(top_nodes, above, node_paths, f"tree bigint, position bigint, path {PATH}")
    numbers = subroots.select(F.col("tree").alias("group"), (F.col("position") - 1).alias("position"))
    group_paths = subroot_paths.join(numbers, "position").select(F.col("group").alias("tree"), "path")
    versions = with_paths(
        placed,
        paths_down(group_stages, store_rows(group_paths)),
        leaf_versions,
        "tree bigint, doc_id bigint, digest string, proof_sha256 string, folded_root string, copied_nodes array<string>",
    )
    tops = subroots.select("tree", F.col("digest").alias("subroot")).join(F.broadcast(root.select("root")))
    return versions.join(tops, "tree").select(
        "doc_id",
        F.col("digest").alias("leaf"),
        "subroot",
        "root",
        "proof_sha256",
        "folded_root",
        (F.col("folded_root") == F.col("root")).alias("verified"),
        "copied_nodes",
    )
