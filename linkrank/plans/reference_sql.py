"""Building blocks for the reference SQL that states what the graph queries return.

The SQL is plain DuckDB over the tables registered as views under their own
names. It restates each query's definition directly and shares no code with
the Spark plans, so comparing the two checks the Spark implementation.
Scoring rounds are unrolled into one CTE per round.
"""

from __future__ import annotations

# Seeds: the distinct ids of the root set.
ROOT_SET_SEEDS = "SELECT DISTINCT account_id AS node FROM root_set WHERE account_id IS NOT NULL"
FOLLOW_EDGES = "SELECT src, dst FROM follows"


def subgraph_ctes(
    min_degree: int = 50,
    min_support: int = 1500,
    edges_sql: str = FOLLOW_EDGES,
    seeds_sql: str = ROOT_SET_SEEDS,
) -> str:
    """CTEs ``e, od, act, seeds, aseed, sup, auth, hubrows, hubs, se`` of seed expansion."""
    return f"""
e AS ({edges_sql}),
od AS (SELECT src AS node, COUNT(*) AS degree FROM e GROUP BY src),
act AS (SELECT node, degree FROM od WHERE degree >= {min_degree}),
seeds AS ({seeds_sql}),
aseed AS (SELECT node FROM seeds WHERE node IN (SELECT node FROM act)),
sup AS (SELECT dst AS node, COUNT(*) AS support FROM e WHERE src IN (SELECT node FROM aseed) GROUP BY dst),
auth AS (SELECT node, support FROM sup WHERE support >= {min_support}),
hubrows AS (SELECT src, dst FROM e WHERE dst IN (SELECT node FROM auth) AND src IN (SELECT node FROM act)),
hubs AS (SELECT DISTINCT src AS node FROM hubrows),
se AS (SELECT DISTINCT src, dst FROM hubrows)"""


def subgraph_state_ctes() -> str:
    """CTEs ``st0, ie, oe``: the starting state and link edges of the seed-grown subgraph (after subgraph_ctes)."""
    return """
st0 AS (SELECT node, 'H' AS role, 1.0::DOUBLE AS prev, 1.0::DOUBLE AS score FROM hubs
        UNION ALL SELECT node, 'A', 1.0::DOUBLE, 1.0::DOUBLE FROM auth),
ie AS (SELECT dst AS node, src AS nbr FROM se),
oe AS (SELECT src AS node, dst AS nbr FROM se)"""


def normalized_cte(name: str, raw: str) -> str:
    """CTE ``name``: the rows of ``raw`` with each role divided by its L2 norm (0.0 when it is 0)."""
    return f"""
{name}_n AS (SELECT role, SQRT(SUM(score * score)) AS norm FROM {raw} GROUP BY role),
{name} AS (SELECT r.node, r.role, r.prev,
           CASE WHEN n.norm > 0 THEN r.score / n.norm ELSE 0.0 END AS score
           FROM {raw} r JOIN {name}_n n ON r.role = n.role)"""


def totals_cte(name: str, edges: str, values: str, role: str, column: str) -> str:
    """Per node with a link row: the sum of the neighbours' ``column`` over rows of ``role`` (0 if none)."""
    return f"""
{name} AS (SELECT l.node, SUM(COALESCE(v.{column}, 0.0)) AS t FROM {edges} l
           LEFT JOIN {values} v ON v.role = '{role}' AND v.node = l.nbr GROUP BY l.node)"""


def rounds_ctes(rounds: int, schedule: str) -> str:
    """CTEs ``st1 .. st<rounds>`` after ``st0, ie, oe``: ``simultaneous``, ``alternating`` or ``frozen``."""
    parts = []
    for k in range(1, rounds + 1):
        prev = f"st{k - 1}"
        if schedule == "frozen":
            adv = prev
        else:
            parts.append(f"\nadv{k} AS (SELECT node, role, score AS prev, score FROM {prev})")
            adv = f"adv{k}"
        if schedule in ("simultaneous", "frozen"):
            parts.append(totals_cte(f"at{k}", "ie", adv, "H", "prev"))
            parts.append(totals_cte(f"ht{k}", "oe", adv, "A", "prev"))
            parts.append(
                f"""
raw{k} AS (SELECT s.node, s.role, s.prev,
           CASE WHEN s.role = 'A' THEN COALESCE(a.t, s.score) ELSE COALESCE(h.t, s.score) END AS score
           FROM {adv} s LEFT JOIN at{k} a ON s.role = 'A' AND a.node = s.node
           LEFT JOIN ht{k} h ON s.role = 'H' AND h.node = s.node)"""
            )
            parts.append(normalized_cte(f"st{k}", f"raw{k}"))
        elif schedule == "alternating":
            parts.append(totals_cte(f"at{k}", "ie", adv, "H", "score"))
            parts.append(
                f"""
araw{k} AS (SELECT s.node, s.role, s.prev, COALESCE(a.t, s.score) AS score
            FROM {adv} s LEFT JOIN at{k} a ON a.node = s.node WHERE s.role = 'A')"""
            )
            parts.append(normalized_cte(f"anew{k}", f"araw{k}"))
            parts.append(totals_cte(f"ht{k}", "oe", f"anew{k}", "A", "score"))
            parts.append(
                f"""
hraw{k} AS (SELECT s.node, s.role, s.prev, COALESCE(h.t, s.score) AS score
            FROM {adv} s LEFT JOIN ht{k} h ON h.node = s.node WHERE s.role = 'H')"""
            )
            parts.append(normalized_cte(f"hnew{k}", f"hraw{k}"))
            parts.append(f"\nst{k} AS (SELECT * FROM anew{k} UNION ALL SELECT * FROM hnew{k})")
        else:
            raise ValueError(schedule)
    return ",".join(parts)


def follower_scores_sql(
    min_degree: int = 50,
    min_support: int = 1500,
    rounds: int = 2,
    schedule: str = "simultaneous",
    columns: str = "node, role, score",
    edges_sql: str = FOLLOW_EDGES,
    seeds_sql: str = ROOT_SET_SEEDS,
) -> str:
    """Scores of the seed-grown subgraph after ``rounds`` rounds of ``schedule``."""
    ctes = [subgraph_ctes(min_degree, min_support, edges_sql, seeds_sql), subgraph_state_ctes()]
    if rounds:
        ctes.append(rounds_ctes(rounds, schedule))
    return f"WITH {','.join(ctes)}\nSELECT {columns} FROM st{rounds}"


def integer_token(expr: str) -> str:
    """DuckDB: ``expr`` as a BIGINT if it is a decimal integer within 64 bits, else NULL."""
    return f"CASE WHEN regexp_full_match({expr}, '[+-]?[0-9]+') THEN TRY_CAST({expr} AS BIGINT) END"


def decimal_token(expr: str) -> str:
    """DuckDB: ``expr`` as a DOUBLE if it is a decimal number (exponent allowed), else NULL."""
    return (
        f"CASE WHEN regexp_full_match({expr}, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
        f"THEN TRY_CAST({expr} AS DOUBLE) END"
    )


# White space characters that separate tokens, for DuckDB's trim().
WHITESPACE_CHARS = "' ' || chr(9) || chr(13) || chr(10) || chr(12)"


def whitespace_tokens(expr: str) -> str:
    """DuckDB: the white-space separated tokens of ``expr`` (empty list for a blank line)."""
    trimmed = f"trim({expr}, {WHITESPACE_CHARS})"
    return f"CASE WHEN {trimmed} = '' THEN []::VARCHAR[] ELSE regexp_split_to_array({trimmed}, '[ \\t\\r\\n\\f]+') END"


def edge_lines_ctes(table: str = "follow_lines") -> str:
    """CTE ``el(file, line_no, line, src, dst, valid)``: every edge line with its verdict."""
    fields = "regexp_split_to_array(line, '[ ,]')"
    return f"""
ef AS (SELECT file, line_no, line, {fields} AS f FROM {table}),
ep AS (SELECT file, line_no, line, {integer_token('f[1]')} AS src,
       CASE WHEN len(f) >= 2 THEN {integer_token('f[2]')} END AS dst FROM ef),
el AS (SELECT file, line_no, line, src IS NOT NULL AND dst IS NOT NULL AS valid,
       CASE WHEN src IS NOT NULL AND dst IS NOT NULL THEN src END AS src,
       CASE WHEN src IS NOT NULL AND dst IS NOT NULL THEN dst END AS dst FROM ep)"""


def adjacency_lines_cte(table: str = "adjacency_lines") -> str:
    """CTE ``al(file, line_no, node, neighbors)``: adjacency lines as typed rows."""
    return f"""
at0 AS (SELECT file, line_no, {whitespace_tokens('line')} AS t FROM {table}),
al AS (SELECT file, line_no, CAST(t[1] AS BIGINT) AS node,
       list_transform(t[2:], lambda x: CAST(x AS BIGINT)) AS neighbors FROM at0)"""


def state_ctes() -> str:
    """CTEs ``st0, lk, ie, oe``: a saved state parsed from ``score_lines`` and ``link_lines``."""
    tokens = whitespace_tokens("line")
    return f"""
sp AS (SELECT {tokens} AS t FROM score_lines),
sr AS (SELECT CAST(t[1] AS BIGINT) AS node, CASE WHEN t[2] = 'H' THEN 'H' ELSE 'A' END AS role,
       {decimal_token('t[3]')} AS prev, {decimal_token('t[4]')} AS score FROM sp),
sk AS (SELECT node, role, prev, score,
       ROW_NUMBER() OVER (PARTITION BY node, role ORDER BY prev DESC, score DESC) AS k FROM sr),
st0 AS (SELECT node, role, prev, score FROM sk WHERE k = 1),
lp AS (SELECT {tokens} AS t FROM link_lines),
lr AS (SELECT CAST(t[1] AS BIGINT) AS node, t[2] AS direction,
       list_sort(list_distinct(list_transform(t[3:], lambda x: CAST(x AS BIGINT)))) AS nbrs FROM lp
       WHERE t[2] IN ('I', 'O')),
lk AS (SELECT node, direction, MAX(nbrs) AS neighbors FROM lr GROUP BY node, direction),
ie AS (SELECT node, UNNEST(CASE WHEN len(neighbors) = 0 THEN [NULL::BIGINT] ELSE neighbors END) AS nbr
       FROM lk WHERE direction = 'I'),
oe AS (SELECT node, UNNEST(CASE WHEN len(neighbors) = 0 THEN [NULL::BIGINT] ELSE neighbors END) AS nbr
       FROM lk WHERE direction = 'O')"""


def state_scores_sql(rounds: int, schedule: str) -> str:
    """Scores ``(node, role, prev, score)`` of a saved state after ``rounds`` rounds."""
    return f"WITH {state_ctes()},{rounds_ctes(rounds, schedule)}\nSELECT node, role, prev, score FROM st{rounds}"
