"""Hub and authority scoring (Kleinberg's HITS) on edge rows.

State is a DataFrame ``(node, role, prev, score)`` with role ``H`` (hub) or
``A`` (authority); a node may hold both roles. Links are edge rows:

* ``in_edges`` ``(node, nbr)``: an authority and one of its in-neighbours;
* ``out_edges`` ``(node, nbr)``: a hub and one of its out-neighbours.

A node whose link row exists but is empty appears once with ``nbr`` null, so
"empty list" (new score 0) stays different from "no list" (score kept).

One update is a join of edge rows with the other role's values on ``nbr``
and a ``groupBy(node).sum``. The sum is partially aggregated on the map side,
so an authority followed by a third of all hubs costs one partial row per
map task. Normalising divides each role by its L2 norm: the two norms are a
two-row aggregate, joined back by broadcast (a bound of one row per role).
The score state has the same rows every round; it is counted once and, when
its size fits the broadcast threshold, broadcast so the edge rows are never
shuffled for the join (see :func:`state_fits_broadcast`).

Rounds are chained by a loop in the Spark driver; each round's state is
checkpointed to the reliable checkpoint folder, which cuts the plan (it
would otherwise grow with every round) and keeps finished rounds safe from
executor loss.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.functions.numeric import safe_divide
from linkrank.session import cut_lineage
from linkrank.sources.manifest import append_log, empty_frame, literal_rows, read_log

HUB = "H"
AUTHORITY = "A"
STATE_COLUMNS = ["node", "role", "prev", "score"]


@dataclass(frozen=True)
class LinkEdges:
    """The two link directions of a scoring state as edge rows."""

    in_edges: DataFrame  # (node = authority, nbr = in-neighbour), nbr null for an empty list
    out_edges: DataFrame  # (node = hub, nbr = out-neighbour), nbr null for an empty list

    @staticmethod
    def from_links(links: DataFrame) -> "LinkEdges":
        """From ``(node, direction, neighbors)`` rows, one per node and direction."""

        def side(direction: str) -> DataFrame:
            rows = links.where(F.col("direction") == direction)
            return rows.select("node", F.explode_outer("neighbors").alias("nbr"))

        return LinkEdges(side("I"), side("O"))

    @staticmethod
    def from_edges(edges: DataFrame) -> "LinkEdges":
        """From distinct scored edges ``(src = hub, dst = authority)``."""
        return LinkEdges(
            edges.select(F.col("dst").alias("node"), F.col("src").alias("nbr")),
            edges.select(F.col("src").alias("node"), F.col("dst").alias("nbr")),
        )

    def materialized(self) -> "LinkEdges":
        """Both directions checkpointed once, since every round reads them."""
        return LinkEdges(cut_lineage(self.in_edges), cut_lineage(self.out_edges))


def _role(state: DataFrame, role: str) -> DataFrame:
    return state.where(F.col("role") == role)


def _values(state: DataFrame, role: str, column: str) -> DataFrame:
    """``(nbr, v)``: the chosen value of every node holding ``role``."""
    return _role(state, role).select(F.col("node").alias("nbr"), F.col(column).alias("v"))


def _side(df: DataFrame, small: bool) -> DataFrame:
    return F.broadcast(df) if small else df


def update_role(rows: DataFrame, edges: DataFrame, neighbor_values: DataFrame, small: bool = False) -> DataFrame:
    """New raw scores for ``rows`` (one role): the sum of neighbour values over each node's links.

    Neighbours without a value add 0, an empty link list gives 0, and a node
    with no link row keeps its score. ``prev`` is carried through unchanged.
    ``small`` says the state is known to fit a broadcast (see :func:`state_fits_broadcast`).
    """
    joined = edges.join(_side(neighbor_values, small), "nbr", "left")
    totals = joined.groupBy("node").agg(F.sum(F.coalesce(F.col("v"), F.lit(0.0))).alias("__total"))
    # There is a total for every linked node, of which a small state may hold few: never force a broadcast.
    updated = rows.join(totals, "node", "left")
    new_score = F.when(F.col("__total").isNotNull(), F.col("__total")).otherwise(F.col("score"))
    return updated.select("node", "role", "prev", new_score.alias("score"))


def authority_update(state: DataFrame, links: LinkEdges, value: str = "prev", small: bool = False) -> DataFrame:
    """Authority rows with score = sum of the hubs' ``value`` over their in-links."""
    return update_role(_role(state, AUTHORITY), links.in_edges, _values(state, HUB, value), small)


def hub_update(state: DataFrame, links: LinkEdges, value: str = "prev", small: bool = False) -> DataFrame:
    """Hub rows with score = sum of the authorities' ``value`` over their out-links."""
    return update_role(_role(state, HUB), links.out_edges, _values(state, AUTHORITY, value), small)


def normalize_scores(state: DataFrame) -> DataFrame:
    """Each role's scores divided by that role's L2 norm (0.0 when the norm is 0); ``prev`` kept."""
    norms = state.groupBy("role").agg(F.sqrt(F.sum(F.col("score") * F.col("score"))).alias("__norm"))
    joined = state.join(F.broadcast(norms), "role")
    return joined.select("node", "role", "prev", safe_divide(F.col("score"), F.col("__norm")).alias("score"))


def _tagged_edges(links: LinkEdges) -> DataFrame:
    """Both link directions as one table ``(node, role, nbr, nbr_role)``."""
    a = links.in_edges.select("node", F.lit(AUTHORITY).alias("role"), "nbr", F.lit(HUB).alias("nbr_role"))
    h = links.out_edges.select("node", F.lit(HUB).alias("role"), "nbr", F.lit(AUTHORITY).alias("nbr_role"))
    return a.unionByName(h)


def update_both_roles(state: DataFrame, links: LinkEdges, value: str = "prev", small: bool = False) -> DataFrame:
    """Raw updates of both roles from the same old values, in one join and one aggregation.

    Authorities sum their in-neighbours' hub ``value``; hubs sum their
    out-neighbours' authority ``value``. Tagging the edge rows with both roles
    lets one shuffle join and one partially aggregated sum do the work of two.
    """
    values = state.select(F.col("node").alias("nbr"), F.col("role").alias("nbr_role"), F.col(value).alias("v"))
    joined = _tagged_edges(links).join(_side(values, small), ["nbr", "nbr_role"], "left")
    totals = joined.groupBy("node", "role").agg(F.sum(F.coalesce(F.col("v"), F.lit(0.0))).alias("__total"))
    # There is a total for every linked node, of which a small state may hold few: never force a broadcast.
    updated = state.join(totals, ["node", "role"], "left")
    new_score = F.when(F.col("__total").isNotNull(), F.col("__total")).otherwise(F.col("score"))
    return updated.select("node", "role", "prev", new_score.alias("score"))


def frozen_round(state: DataFrame, links: LinkEdges, small: bool = False) -> DataFrame:
    """One round that reads ``prev`` and never advances it: both roles update, then normalise."""
    return normalize_scores(update_both_roles(state, links, "prev", small))


def simultaneous_round(state: DataFrame, links: LinkEdges, small: bool = False) -> DataFrame:
    """One HITS round: ``prev`` takes ``score``, both roles update from the old values, then normalise."""
    advanced = state.withColumn("prev", F.col("score"))
    return normalize_scores(update_both_roles(advanced, links, "prev", small))


def alternating_round(state: DataFrame, links: LinkEdges, small: bool = False) -> DataFrame:
    """One HITS round in the paper's order: authorities, normalise, then hubs from the new authorities.

    The raw authority scores are stored before they are used, because their norm,
    the result and the hubs' update all read them.
    """
    advanced = state.withColumn("prev", F.col("score"))
    authorities = normalize_scores(cut_lineage(authority_update(advanced, links, "score", small)))
    hub_values = authorities.select(F.col("node").alias("nbr"), F.col("score").alias("v"))
    hubs = normalize_scores(update_role(_role(advanced, HUB), links.out_edges, hub_values, small))
    return authorities.unionByName(hubs)


SCHEDULES: dict[str, Callable[[DataFrame, LinkEdges, bool], DataFrame]] = {
    "simultaneous": simultaneous_round,
    "alternating": alternating_round,
    "frozen": frozen_round,
}


# Bytes a score row takes in a broadcast hash table, generously: id, role, two doubles, overhead.
_STATE_ROW_BYTES = 64
_UNITS = {"": 1, "b": 1, "k": 1 << 10, "kb": 1 << 10, "m": 1 << 20, "mb": 1 << 20, "g": 1 << 30, "gb": 1 << 30}


def _bytes(text: str) -> int:
    text = text.strip().lower()
    digits = text.rstrip("bkmgt")
    return int(float(digits) * _UNITS.get(text[len(digits):], 1))


def state_fits_broadcast(state: DataFrame) -> bool:
    """Whether a score state is small enough to broadcast in every round.

    The state has the same rows in every round, so it is counted once. It
    is broadcast when its estimated size is under the session's broadcast
    threshold; otherwise the joins are left to adaptive execution, which
    shuffles both sides and splits skewed partitions.
    """
    threshold = _bytes(state.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold", "10m") or "-1")
    if threshold <= 0:
        return False
    return state.count() * _STATE_ROW_BYTES <= threshold


def run_rounds(
    state: DataFrame,
    links: LinkEdges,
    rounds: int = 2,
    schedule: str = "simultaneous",
    on_round: Callable[[int, DataFrame], None] | None = None,
) -> DataFrame:
    """``rounds`` rounds of ``schedule``; each round's state is checkpointed.

    The starting state is not checkpointed itself: the first round's
    checkpoint cuts whatever lineage it carries.

    ``on_round(r, state)`` is called after round ``r`` is materialised (for
    saving or writing each round).
    """
    step = SCHEDULES[schedule]
    current = state.select(*STATE_COLUMNS)
    small = state_fits_broadcast(current)
    for r in range(1, rounds + 1):
        current = cut_lineage(step(current, links, small))
        if on_round is not None:
            on_round(r, current)
    return current


def max_change(state: DataFrame) -> float:
    """The largest ``|score - prev|`` of a state that a round just produced (0.0 when empty).

    A round moves each old score into ``prev`` before it updates ``score``, so
    this is how far the round moved any score, with no join to the old state.
    """
    row = state.agg(F.max(F.abs(F.col("score") - F.col("prev"))).alias("d")).collect()[0]
    return float(row["d"] or 0.0)


def run_until_converged(
    state: DataFrame,
    links: LinkEdges,
    tolerance: float = 1e-12,
    max_rounds: int = 10_000,
    schedule: str = "alternating",
) -> tuple[DataFrame, int]:
    """Rounds of ``schedule`` until no score moves by more than ``tolerance``.

    Returns the final state and the number of rounds run. Only one number per
    round (the largest change) comes back to the Spark driver. ``schedule``
    must advance ``prev`` (``alternating`` or ``simultaneous``). Scores that have
    not settled after ``max_rounds`` are an error, not a result.
    """
    if schedule == "frozen":
        raise ValueError("frozen rounds never advance and cannot converge")
    step = SCHEDULES[schedule]
    current = state.select(*STATE_COLUMNS)
    small = state_fits_broadcast(current)
    for r in range(1, max_rounds + 1):
        current = cut_lineage(step(current, links, small))
        if max_change(current) <= tolerance:
            return current, r
    raise RuntimeError(f"the scores still moved by more than {tolerance} after {max_rounds} rounds")


_ROUND_LOG_SCHEMA = "round int, folder string, committed_ns bigint"


def _round_log(spark, path: str) -> DataFrame:
    """The newest committed folder of every saved round, ``(round, folder)``."""
    log = read_log(spark, f"{path}/_rounds", _ROUND_LOG_SCHEMA)
    newest = log.groupBy("round").agg(F.max(F.struct("committed_ns", "folder")).alias("c"))
    return newest.select("round", F.col("c.folder").alias("folder"))


def saved_rounds(spark, path: str) -> dict[int, str]:
    """``{round: folder}`` of the complete rounds saved under ``path`` (a handful of small rows)."""
    return {int(r["round"]): r["folder"] for r in _round_log(spark, path).collect()}


def input_fingerprint(state: DataFrame, links: LinkEdges, schedule: str) -> str:
    """A short text that changes with the starting scores, the links or the schedule."""
    parts = [schedule]
    for table in (state.select(*STATE_COLUMNS), links.in_edges, links.out_edges):
        row = table.agg(F.count(F.lit(1)), F.sum(F.xxhash64(*table.columns).cast("decimal(38,0)"))).first()
        parts.append(f"{row[0]}/{row[1] or 0}")
    return " ".join(parts)


def check_same_input(spark, path: str, fingerprint: str) -> None:
    """Note what the rounds under ``path`` start from, or refuse rounds that started from something else."""
    noted = read_log(spark, f"{path}/_input", "fingerprint string").first()
    if noted is None:
        append_log(literal_rows(spark, "fingerprint string", [(fingerprint,)]), f"{path}/_input")
    elif noted["fingerprint"] != fingerprint:
        raise ValueError(f"the rounds saved under {path} belong to other input or parameters")


def run_saved_rounds(
    state: DataFrame,
    links: LinkEdges,
    rounds: int,
    path: str,
    schedule: str = "simultaneous",
    start_round: int | None = None,
) -> DataFrame:
    """Rounds 1..``rounds`` of ``schedule``, each saved under ``path`` as soon as it finishes.

    A round is written to a fresh folder and only then recorded in the round
    log, so a round that stops half way is never read. A new call with the
    same ``path`` continues after the last complete round (or after
    ``start_round`` when given, which must be saved or 0) and returns
    ``(round, node, role, prev, score)`` for every round 1..``rounds``. Rounds
    saved for another starting state, other links or another schedule are refused.
    """
    spark = state.sparkSession
    path = path.rstrip("/")
    check_same_input(spark, path, input_fingerprint(state, links, schedule))
    done = saved_rounds(spark, path)
    if start_round is None:
        start = 0
        while start + 1 in done and start + 1 <= rounds:
            start += 1
    else:
        start = start_round
        if start and start not in done:
            raise ValueError(f"round {start} is not saved under {path}")
    step = SCHEDULES[schedule]
    if start == 0:
        current = state.select(*STATE_COLUMNS)
    else:
        current = spark.read.parquet(f"{path}/{done[start]}").select(*STATE_COLUMNS)
    small = state_fits_broadcast(current)
    for r in range(start + 1, rounds + 1):
        folder = f"round={r}-{uuid.uuid4().hex}"
        step(current, links, small).write.mode("errorifexists").parquet(f"{path}/{folder}")
        # The saved round is also what the next one starts from.
        current = spark.read.parquet(f"{path}/{folder}").select(*STATE_COLUMNS)
        append_log(literal_rows(spark, _ROUND_LOG_SCHEMA, [(r, folder, time.time_ns())]), f"{path}/_rounds")
    done = saved_rounds(spark, path)
    parts = [
        spark.read.parquet(f"{path}/{done[r]}").select(F.lit(r).cast("int").alias("round"), *STATE_COLUMNS)
        for r in range(1, rounds + 1)
    ]
    result = parts[0] if parts else empty_frame(spark, "round int, node bigint, role string, prev double, score double")
    for part in parts[1:]:
        result = result.unionByName(part)
    return result
