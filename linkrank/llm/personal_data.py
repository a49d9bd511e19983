"""Personal data found by anchors.

One Aho-Corasick pass over a text finds the few places where personal data can
be: at-signs, plus signs, digits, address schemes and words that announce an
account or a secret. A small parser for each kind then grows the anchor to its
exact boundaries and validates it. Text without anchors costs nothing more.

The kinds ``email``, ``ip``, ``card`` and ``phone`` come first in results. The
others are ``account`` (a bank account number after its cue, either an IBAN with
valid check digits or a plain number), ``secret`` (a long value assigned to a word
such as "token", or a shorter one assigned to "password") and ``login`` (a web
address that holds a user name).
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "account", "secret", "login")

LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
DOTTED = re.compile(r"[0-9]+(?:\.[0-9]+){3}")
DIGITS = re.compile(r"[0-9]+")
DIGIT_GROUPS = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
#: What may stand between an account cue and the number, as in "account no. is: ".
LINKED = r"(?:[\W_]{0,3}(?i:numbers?|num|no|nr|is)(?![A-Za-z0-9]))*[\W_]{0,3}"
IBAN = re.compile(LINKED + r"([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{2,4}){3,8})(?![A-Za-z0-9])")
#: Characters of an IBAN by country.
IBAN_LENGTHS = {
    "AD": 24, "AE": 23, "AL": 28, "AT": 20, "AZ": 28, "BA": 20, "BE": 16, "BG": 22, "BH": 22, "BR": 29, "BY": 28, "CH": 21,
    "CR": 22, "CY": 28, "CZ": 24, "DE": 22, "DK": 18, "DO": 28, "EE": 20, "ES": 24, "FI": 18, "FO": 18, "FR": 27, "GB": 22,
    "GE": 22, "GI": 23, "GL": 18, "GR": 27, "GT": 28, "HR": 21, "HU": 28, "IE": 22, "IL": 23, "IQ": 23, "IS": 26, "IT": 27,
    "JO": 30, "KW": 30, "KZ": 20, "LB": 28, "LI": 21, "LT": 20, "LU": 20, "LV": 21, "MC": 27, "MD": 24, "ME": 22, "MK": 19,
    "MR": 27, "MT": 31, "MU": 30, "NL": 18, "NO": 15, "PK": 24, "PL": 28, "PS": 29, "PT": 25, "QA": 29, "RO": 24, "RS": 22,
    "SA": 24, "SE": 24, "SI": 19, "SK": 24, "SM": 27, "TN": 24, "TR": 26, "UA": 29, "VA": 22, "VG": 24, "XK": 20,
}
#: Six to 17 digits that are not a date.
PLAIN_ACCOUNT = re.compile(LINKED + r"(?![0-9]{4}-[0-9]{2}-[0-9]{2}(?![0-9]))([0-9](?:[ -]?[0-9]){5,16})(?![A-Za-z0-9])")
ASSIGNED = re.compile(r"""\s{0,2}[:=]\s{0,2}["']?([A-Za-z0-9+/_-]{16,})""")
PASSWORD = re.compile(r"""\s{0,2}[:=]\s{0,2}["']?([^\s"',;&<>]{5,}[^\s"',;&<>.:?)\]}])""")
LOGIN = re.compile(r"[^\s/@:]+(?::[^\s/@]*)?@[A-Za-z0-9.-]+")

ACCOUNT_CUES = ("iban", "account", "acct")
SECRET_CUES = ("token", "secret", "api_key", "apikey")
PASSWORD_CUES = ("password", "passwd")

Span = tuple[int, int, int]


@cache
def anchors() -> ahocorasick.Automaton:
    """The automaton of all anchors; each maps to its group and length."""
    automaton = ahocorasick.Automaton()
    for sign, group in (("@", "at"), ("+", "plus"), ("://", "scheme"), *((str(d), "digit") for d in range(10))):
        automaton.add_word(sign, (group, len(sign)))
    for cues, group in ((ACCOUNT_CUES, "account"), (SECRET_CUES, "secret"), (PASSWORD_CUES, "password")):
        for cue in cues:
            for form in {cue, cue.upper(), cue.capitalize()}:
                automaton.add_word(form, (group, len(form)))
    automaton.make_automaton()
    return automaton


def digits(piece: str) -> list[int]:
    return [int(c) for c in piece if "0" <= c <= "9"]


def passes_luhn(numbers: list[int]) -> bool:
    doubled = [sum(divmod(2 * n, 10)) for n in numbers[-2::-2]]
    return (sum(numbers[-1::-2]) + sum(doubled)) % 10 == 0


def valid_iban(number: str) -> bool:
    compact = number.replace(" ", "")
    return 15 <= len(compact) <= 34 and int("".join(str(int(c, 36)) for c in compact[4:] + compact[:4])) % 97 == 1


def iban_part(found: str) -> str:
    """The start of ``found`` that is as long as the country's account numbers, without a word that follows."""
    wanted, seen = IBAN_LENGTHS.get(found[:2], len(found)), 0
    for i, character in enumerate(found):
        seen += character != " "
        if seen == wanted:
            return found[: i + 1] if found[i + 1 : i + 2] in ("", " ") else found
    return found


def find_spans(text: str) -> list[Span]:
    """All spans as ``(start, kind number, end)`` in order; positions count characters.

    Within a kind, spans are leftmost and do not overlap: a parser resumes where
    its last candidate ended, also when that candidate was not valid.
    """
    spans: list[Span] = []
    done = [0] * len(KINDS)

    def candidate(kind: str, start: int, end: int, valid: bool) -> None:
        number = KINDS.index(kind)
        done[number] = end
        if valid:
            spans.append((start, number, end))

    for last, (group, length) in anchors().iter(text):
        at = last + 1 - length
        if group == "digit":
            if at >= done[1]:
                if found := DOTTED.match(text, at):
                    candidate("ip", at, found.end(), all(len(part.lstrip("0")) <= 3 and int(part) <= 255 for part in found[0].split(".")))
                else:
                    # No address begins at the other digits of this run either.
                    done[1] = DIGITS.match(text, at).end()
            if at >= done[2] and (found := DIGIT_GROUPS.match(text, at)):
                numbers = digits(found[0])
                candidate("card", at, found.end(), 12 <= len(numbers) <= 19 and passes_luhn(numbers))
        elif group == "at":
            start = at
            while start > done[0] and text[start - 1] in LOCAL:
                start -= 1
            if start < at and (found := DOMAIN.match(text, at + 1)):
                candidate("email", start, found.end(), True)
        elif group == "plus":
            if at >= done[3] and (found := PHONE.match(text, at)):
                candidate("phone", at, found.end(), 9 <= len(digits(found[0])) <= 15)
        elif group == "account":
            if last >= done[4] and (found := IBAN.match(text, last + 1)):
                number = iban_part(found[1])
                candidate("account", found.start(1), found.start(1) + len(number), valid_iban(number))
            elif last >= done[4] and (found := PLAIN_ACCOUNT.match(text, last + 1)):
                candidate("account", found.start(1), found.end(1), True)
        elif group in ("secret", "password"):
            if last >= done[5] and (found := (ASSIGNED if group == "secret" else PASSWORD).match(text, last + 1)):
                candidate("secret", found.start(1), found.end(1), any(c.isdigit() for c in found[1]))
        elif at >= done[6] and (found := LOGIN.match(text, last + 1)):
            candidate("login", found.start(), found.end(), True)
    return sorted(spans)


def described(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def masked(text: str, spans: list[Span]) -> str:
    """The text with every span replaced by its kind; of overlapping spans the first one counts."""
    pieces, at = [], 0
    for start, kind, end in spans:
        if start >= at:
            pieces += [text[at:start], f"[{KINDS[kind].upper()}]"]
        at = max(at, end)
    return "".join([*pieces, text[at:]])


def span_rows(with_masked_text: bool):
    """The Arrow function behind :func:`find_personal_data`."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [text or "" for text in batch.column("text").to_pylist()]
            found = [find_spans(text) for text in texts]
            base = [[span for span in spans if span[1] < len(BASE_KINDS)] for spans in found]
            columns = {"doc_id": batch.column("doc_id")}
            for number, kind in enumerate(BASE_KINDS):
                columns[f"n_{kind}"] = pa.array([sum(s[1] == number for s in spans) for spans in base], pa.int64())
            columns["base_sha256"] = pa.array([hashlib.sha256(described(s).encode()).hexdigest() for s in base], pa.string())
            columns["spans"] = pa.array([described(s) for s in found], pa.string())
            if with_masked_text:
                columns["masked_text"] = pa.array([masked(*pair) for pair in zip(texts, found, strict=True)], pa.string())
            yield pa.RecordBatch.from_pydict(columns)

    return run


def find_personal_data(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", with_masked_text: bool = False
) -> DataFrame:
    """Where personal data is in every text, and on request the text without it.

    One row per input row: ``doc_id``, the counts ``n_email``, ``n_ip``,
    ``n_card`` and ``n_phone``, ``spans`` as ``kind:start:end`` in order of
    start (characters, end exclusive), and ``base_sha256``, a digest of the
    spans of these four kinds alone.

    A null text counts as empty and has no spans. Repeated rows are searched one
    by one, a null id stays null, and other columns are ignored.
    """
    schema = "doc_id bigint, " + "".join(f"n_{kind} bigint, " for kind in BASE_KINDS) + "base_sha256 string, spans string"
    slim = docs.select(F.col(id_column).cast("bigint").alias("doc_id"), F.col(text_column).cast("string").alias("text"))
    return slim.mapInArrow(span_rows(with_masked_text), schema + ", masked_text string" * with_masked_text)
