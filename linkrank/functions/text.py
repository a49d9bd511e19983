"""Column expressions for the line formats of a follower graph.

All of them are built-in Spark expressions, so parsing runs inside whole-stage
code generation on the executors; no Python runs per line.

Formats:

* Edge lines: ``SRC DST`` or ``SRC,DST``. Fields are split at every single
  space or comma and trailing empty fields are dropped; the first two must be
  integers and later fields are ignored.
* Adjacency, link and score lines: tokens separated by runs of white space.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space that separates tokens: space, tab, carriage return, line feed, form feed.
WHITESPACE_CLASS = "[ \\t\\r\\n\\f]"

# A decimal integer with optional sign and leading zeros. \z anchors the true
# end of the text (a plain $ would also accept a trailing line terminator).
INTEGER_PATTERN = "^[+-]?[0-9]+\\z"

# A decimal number, optionally with a fraction and an exponent: 1, 1.0, 2.9E-4.
DECIMAL_PATTERN = "^[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?\\z"

# Edge text fields are separated by exactly one space or one comma.
EDGE_FIELD_SEPARATOR = "[ ,]"


def strict_long(text: Column) -> Column:
    """The integer value of ``text`` if it is a decimal integer within signed 64 bits, else null."""
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("bigint"))


def strict_double(text: Column) -> Column:
    """The value of ``text`` if it is a decimal number (exponent allowed), else null."""
    return F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))


def whitespace_tokens(line: Column) -> Column:
    """Split ``line`` on runs of white space, ignoring leading and trailing white space.

    A line with no token gives an empty array.
    """
    trimmed = F.regexp_replace(line, f"^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+\\z", "")
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(
        F.split(trimmed, f"{WHITESPACE_CLASS}+")
    )


def edge_fields(line: Column) -> Column:
    """Split an edge line at every single space or comma, keeping empty fields."""
    return F.split(line, EDGE_FIELD_SEPARATOR, -1)


def edge_endpoint(line: Column, index: int) -> Column:
    """Field ``index`` (0 or 1) of an edge line as a strict integer, null if absent or malformed."""
    return strict_long(F.get(edge_fields(line), index))


def parsed_longs(tokens: Column) -> Column:
    """Each token as a strict integer; malformed tokens become null."""
    return F.transform(tokens, strict_long)


def all_present(values: Column) -> Column:
    """True when no element of ``values`` is null."""
    return F.forall(values, lambda v: v.isNotNull())


def fail_unless(valid: Column, message: Column) -> Column:
    """A predicate that is true for valid rows and fails the job on the first invalid one.

    Used as a filter condition, so column pruning cannot remove the check.
    """
    return F.when(valid, F.lit(True)).otherwise(F.raise_error(message))


def describe_line(file: Column, line_no: Column, line: Column, what: str) -> Column:
    """An error message naming a malformed line by file, line number and (shortened) text."""
    return F.concat(
        F.lit(f"malformed {what} line at "),
        F.coalesce(file, F.lit("?")),
        F.lit(":"),
        F.coalesce(line_no.cast("string"), F.lit("?")),
        F.lit(": "),
        F.coalesce(F.substring(line, 1, 200), F.lit("<null>")),
    )


def id_list_text(ids: Column) -> Column:
    """Ids rendered in the adjacency text layout: every id followed by one space."""
    return F.array_join(F.transform(ids, lambda x: F.concat(x.cast("string"), F.lit(" "))), "")


def adjacency_line(node: Column, neighbors: Column) -> Column:
    """``node<TAB>n1 n2 ... `` (each neighbour followed by one space; no neighbours gives ``node<TAB>``)."""
    return F.concat(node.cast("string"), F.lit("\t"), id_list_text(neighbors))


def link_line(node: Column, direction: Column, neighbors: Column) -> Column:
    """``node D<TAB>n1 n2 ... `` for direction D (``O`` or ``I``)."""
    return F.concat(node.cast("string"), F.lit(" "), direction, F.lit("\t"), id_list_text(neighbors))


def score_line(node: Column, role: Column, prev: Column, score: Column) -> Column:
    """``NODE ROLE PREV SCORE`` with numbers in Java's shortest round-trip form."""
    return F.concat_ws(" ", node.cast("string"), role, prev.cast("string"), score.cast("string"))


def degree_line(node: Column, degree: Column) -> Column:
    """``node<TAB>degree``."""
    return F.concat(node.cast("string"), F.lit("\t"), degree.cast("string"))
