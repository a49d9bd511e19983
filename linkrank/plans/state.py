"""Scoring steps on a saved text state (score lines and link lines).

The state is read with the strict scans: one ``(node, role)`` row per score,
one neighbour set per ``(node, direction)`` link. Every function returns
``(node, role, prev, score)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linkrank.operators import audit, scoring
from linkrank.plans.reference_sql import (
    decimal_token,
    integer_token,
    normalized_cte,
    state_ctes,
    state_scores_sql,
    totals_cte,
    whitespace_tokens,
)
from linkrank.session import scratch_path
from linkrank.sources import sinks
from linkrank.sources import text as scans
from linkrank.sources.tables import text_lines


def load_state(spark: SparkSession, folder: str) -> tuple[DataFrame, scoring.LinkEdges]:
    """The saved scores and links; links are checkpointed because every round reads them."""
    scores = scans.scores_scan(text_lines(spark, folder, "score_lines"))
    links = scoring.LinkEdges.from_links(scans.links_scan(text_lines(spark, folder, "link_lines")))
    return scores, links.materialized()


def authority_update(spark: SparkSession, folder: str) -> DataFrame:
    """Authorities' new raw scores: the sum of their in-neighbours' previous hub scores."""
    scores, links = load_state(spark, folder)
    return scoring.authority_update(scores, links, "prev")


def hub_update(spark: SparkSession, folder: str) -> DataFrame:
    """Hubs' new raw scores: the sum of the previous authority scores they link to."""
    scores, links = load_state(spark, folder)
    return scoring.hub_update(scores, links, "prev")


def normalize_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Each role's scores scaled to unit Euclidean length (all 0.0 when the role sums to 0)."""
    return scoring.normalize_scores(scans.scores_scan(text_lines(spark, folder, "score_lines")))


def hits(spark: SparkSession, folder: str, rounds: int = 2) -> DataFrame:
    """Real HITS on the saved state: both roles from the previous round's values, then normalise."""
    scores, links = load_state(spark, folder)
    return scoring.run_rounds(scores, links, rounds, "simultaneous")


def hits_alternating(spark: SparkSession, folder: str, rounds: int = 2) -> DataFrame:
    """HITS in the paper's order: authorities first, then hubs from the new authority scores."""
    scores, links = load_state(spark, folder)
    return scoring.run_rounds(scores, links, rounds, "alternating")


def hits_state_rounds_job(spark: SparkSession, folder: str, rounds: int = 2, output: str | None = None) -> DataFrame:
    """The scorer as originally written: rounds that never advance ``prev``.

    With an output folder, each round's score lines go to ``<output>/round=N``
    as soon as the round is done; a failing round raises.
    """
    scores, links = load_state(spark, folder)

    def write_round(r: int, state: DataFrame) -> None:
        sinks.write_scores(state, f"{output.rstrip('/')}/round={r}")

    return scoring.run_rounds(scores, links, rounds, "frozen", write_round if output is not None else None)


def saved_state_check(spark: SparkSession, folder: str, quarantine: str | None = None) -> DataFrame:
    """Conflicting, missing and one-sided entries of a saved state, to be looked at before scoring resumes from it.

    Lines that don't parse or have an unknown tag count nowhere. They are written as a
    Parquet table ``(file, line_no, line)`` to ``quarantine``, by default a new folder
    under the shared checkpoint folder.
    """
    scores = audit.label_score_lines(text_lines(spark, folder, "score_lines"))
    links = audit.label_link_lines(text_lines(spark, folder, "link_lines"))
    target = quarantine or scratch_path(spark, "state-quarantine")
    audit.set_aside(scores, links).write.mode("errorifexists").parquet(target)
    return audit.audit_state(scores, links)


# Reference SQL (DuckDB, tables as views under their names) for the queries above.

AUTHORITY_UPDATE_SQL = f"""WITH {state_ctes()},{totals_cte("a_tot", "ie", "st0", "H", "prev")}
SELECT s.node, s.role, s.prev, COALESCE(a.t, s.score) AS score FROM st0 s LEFT JOIN a_tot a ON a.node = s.node
WHERE s.role = 'A'"""

HUB_UPDATE_SQL = f"""WITH {state_ctes()},{totals_cte("h_tot", "oe", "st0", "A", "prev")}
SELECT s.node, s.role, s.prev, COALESCE(h.t, s.score) AS score FROM st0 s LEFT JOIN h_tot h ON h.node = s.node
WHERE s.role = 'H'"""

NORMALIZE_SCORES_SQL = f"WITH {state_ctes()},{normalized_cte('st1', 'st0')}\nSELECT node, role, prev, score FROM st1"

HITS_SQL = state_scores_sql(2, "simultaneous")

HITS_ALTERNATING_SQL = state_scores_sql(2, "alternating")

HITS_STATE_ROUNDS_SQL = state_scores_sql(2, "frozen")

SAVED_STATE_CHECK_SQL = f"""
WITH sp AS (SELECT {whitespace_tokens('line')} AS t FROM score_lines),
sv AS (SELECT {integer_token('t[1]')} AS node, CASE WHEN t[2] = 'H' THEN 'H' ELSE 'A' END AS role,
       t[2] NOT IN ('H', 'A') AS unknown, {decimal_token('t[3]')} AS prev, {decimal_token('t[4]')} AS score FROM sp),
sc AS (SELECT node, role, BOOL_OR(unknown) AS unknown_role, COUNT(DISTINCT (prev, score)) AS score_versions FROM sv
       WHERE node IS NOT NULL AND prev IS NOT NULL AND score IS NOT NULL GROUP BY node, role),
lp AS (SELECT {whitespace_tokens('line')} AS t FROM link_lines),
lv AS (SELECT {integer_token('t[1]')} AS node, CASE t[2] WHEN 'O' THEN 'H' WHEN 'I' THEN 'A' END AS role,
       list_transform(t[3:], lambda x: {integer_token('x')}) AS ids FROM lp),
li AS (SELECT node, role, list_sort(list_distinct(ids)) AS ids FROM lv
       WHERE node IS NOT NULL AND role IS NOT NULL AND len(list_filter(ids, lambda x: x IS NULL)) = 0),
ver AS (SELECT node, role, COUNT(DISTINCT ids) AS link_versions FROM li GROUP BY node, role),
nb AS (SELECT DISTINCT node, role, UNNEST(ids) AS nbr FROM li),
agg AS (SELECT n.node, n.role, COUNT(*) AS neighbors,
        COUNT(*) FILTER (NOT EXISTS (SELECT 1 FROM sc s WHERE s.node = n.nbr AND s.role <> n.role)) AS unscored,
        COUNT(*) FILTER (NOT EXISTS (SELECT 1 FROM nb m WHERE m.node = n.nbr AND m.nbr = n.node AND m.role <> n.role)) AS one_sided
        FROM nb n GROUP BY n.node, n.role)
SELECT node, role, unknown_role, score_versions, COALESCE(link_versions, 0) AS link_versions,
       COALESCE(neighbors, 0) AS neighbors, COALESCE(unscored, 0) AS unscored, COALESCE(one_sided, 0) AS one_sided
FROM sc LEFT JOIN ver USING (node, role) LEFT JOIN agg USING (node, role)"""
