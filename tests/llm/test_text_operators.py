"""Operators on single texts, against direct computations over small, odd rows."""

from __future__ import annotations

import collections
import hashlib
import math
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest

from linkrank.llm import context_mixing
from linkrank.llm.decontamination import drop_contaminated, find_overlaps
from linkrank.llm.elias_fano import EliasFano
from linkrank.llm.likelihood import likelihood_scores
from linkrank.llm.neighbours import drop_poor_quality, quality_scores
from linkrank.llm.personal_data import KINDS, find_personal_data, find_spans
from linkrank.llm.repetition import repetition_rules
from linkrank.llm.words import text_bytes

SCHEMA = "doc_id bigint, text string, n_words string, spans string"
PASSAGE = " ".join(f"word{i}" for i in range(60))


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up texts: nulls, blanks, repeats, a very long one, and columns named like results."""
    texts = [None, "", " \n\t ", "one", PASSAGE, PASSAGE, f"{PASSAGE}\n{PASSAGE}\n{PASSAGE}", "\nsame line\nsame line\n\n"]
    texts += ["Éa # b | ç\vd " * 30, "again " * 5000, "\n" + " ".join(f"w{i % 977}x{i % 31}" for i in range(20000))]
    rows = [(i, text, "x", "y") for i, text in enumerate(texts)]
    return spark.createDataFrame([*rows, (None, "no id here", "x", "y"), rows[4]], SCHEMA)


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def longest_repeat_at(tokens, i):
    return max((next((k for k in range(len(tokens)) if max(i, j) + k >= len(tokens) or tokens[i + k] != tokens[j + k]), 0)
                for j in range(len(tokens)) if j != i), default=0)


def test_repetition_counts(docs):
    texts = {row.doc_id: row.text for row in docs.collect()}
    for row in repetition_rules(docs).collect():
        text, tokens = texts[row.doc_id] or "", words(texts[row.doc_id])
        windows = collections.Counter(zip(tokens, tokens[1:], tokens[2:], strict=False))
        repeated = {i + k for i, w in enumerate(zip(tokens, tokens[1:], tokens[2:], strict=False)) if windows[w] > 1 for k in range(3)}
        lines = [line for line in text.split("\n") if words(line)]
        expected = (len(tokens), sum(map(len, tokens)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == expected
        if len(tokens) < 300:
            spans = [longest_repeat_at(tokens, i) for i in range(len(tokens))]
            assert row.longest_repeat == max([s for s in spans if s >= 8], default=0)
    kept = {row.doc_id: row.kept for row in repetition_rules(docs).collect()}
    assert kept[4] and not kept[6] and not kept[9] and not kept[0]


def test_personal_data_spans(spark):
    # Made-up addresses and numbers.
    text = "é a.b@mail.example.com, 10.0.0.256 10.0.0.25 +1 (017) 555-7713 4111 1111 1111 1111 x@y token = 'abcdef0123456789abcd'"
    rows = find_personal_data(spark.createDataFrame([(1, text), (2, None)], "doc_id bigint, text string"), with_masked_text=True).collect()
    found = {kind: text[int(a) : int(b)] for kind, a, b in (span.split(":") for span in rows[0].spans.split(","))}
    assert found["email"] == "a.b@mail.example.com" and found["ip"] == "10.0.0.25" and found["secret"] == "abcdef0123456789abcd"
    assert (rows[0].n_email, rows[0].n_ip) == (1, 1) and "[EMAIL]" in rows[0].masked_text and "mail.example" not in rows[0].masked_text
    assert rows[1].spans == "" and rows[1].base_sha256 == hashlib.sha256(b"").hexdigest()


@pytest.mark.parametrize(("text", "value"), [
    # Made-up accounts and passwords.
    ("Account number: GB82 WEST 1234 5698 7654 32", "GB82 WEST 1234 5698 7654 32"),
    ("IBAN no. GB82 WEST 1234 5698 7654 32.", "GB82 WEST 1234 5698 7654 32"),
    ("my account no. is 1234-5678, thanks", "1234-5678"),
    ("account_number=0012345678", "0012345678"),
    ("password: Summer2024.", "Summer2024"),
    ("Password = 'w1nter!' and more", "w1nter!"),
    ("account 2024-01-15 and account notes 12345678; password: required", None),
])
def test_accounts_and_passwords_after_their_cues(text, value):
    found = [text[start:end] for start, kind, end in find_spans(text) if KINDS[kind] in ("account", "secret")]
    assert found == ([value] if value else [])


def test_overlaps_allow_two_replaced_words(spark):
    item = [f"item{i}" for i in range(13)]
    texts = {0: None, 1: "", 2: "short text", 3: "x y " + " ".join(item).upper() + ", z"}
    for n, pair in enumerate((a, b) for a in range(13) for b in range(a, 13)):
        texts[10 + n] = "before " + " ".join("changed" if i in pair else w for i, w in enumerate(item)) + " after"
    texts[5] = " ".join("changed" if i in (2, 6, 9) else w for i, w in enumerate(item))
    texts[6] = " ".join(item[:12])
    docs = spark.createDataFrame(list(texts.items()), "doc_id bigint, text string")
    benchmark = spark.createDataFrame([(7, " ".join(item)), (8, None), (None, "tiny")], "item_id bigint, text string")
    found = {row.doc_id for row in find_overlaps(docs, benchmark).collect()}
    assert found == {3, *(d for d in texts if d >= 10)}
    assert {row.doc_id for row in drop_contaminated(docs, benchmark).collect()} == {0, 1, 2, 5, 6}
    assert find_overlaps(docs, benchmark.limit(0)).count() == 0


def test_likelihood_baseline(docs):
    rows = docs.collect()
    tokens = {i: [*(row.text or "").encode().lower().split(), None] for i, row in enumerate(rows)}
    held = [row.doc_id is not None and zlib.crc32(str(row.doc_id).encode()) % 5 == 1 for row in rows]
    counts = collections.Counter(t for i, ts in tokens.items() if not held[i] for t in ts)
    total = counts.total()
    expected = sorted(
        (-1 if row.doc_id is None else row.doc_id, len(tokens[i]), sum(counts[t] > 0 for t in tokens[i]),
         round(sum(math.log10((counts[t] + 0.5) / (total + 0.5 * (len(counts) + 1))) for t in tokens[i]), 4))
        for i, row in enumerate(rows)
    )
    scored = likelihood_scores(docs).collect()
    assert sorted((-1 if r.doc_id is None else r.doc_id, r.n_tokens, r.n_known, round(r.base_score, 4)) for r in scored) == expected
    assert all(r.score <= 0 and r.train_tokens == total for r in scored)
    assert likelihood_scores(docs.limit(0)).count() == 0


def test_every_context_keeps_its_own_counts(spark, docs, monkeypatch):
    random = np.random.default_rng(5)
    texts = ["".join(map(chr, random.integers(33, 123, 5000))) for _ in range(40)]
    expected = collections.Counter(text[i - 5 : i + 1] for text in texts for i in range(5, len(text)))
    _, frequent, rare = context_mixing.count_contexts(spark.createDataFrame([(text,) for text in texts], "text string"))
    assert rare.count() == 0 and len(expected) > 190_000
    # Pairs of the longest context that do not reach back before the start of a text.
    whole = (frequent.pairs >> 56 == 5) & (frequent.pairs >> 44 & 511 > 0)
    assert sorted(frequent.n[whole]) == sorted(expected.values())

    # Counts that are joined give the same scores as counts that are sent to all tasks.
    scores = sorted(row.score for row in likelihood_scores(docs).collect())
    monkeypatch.setattr(context_mixing, "FREQUENT_SHARE", 100)
    assert sorted(row.score for row in likelihood_scores(docs).collect()) == pytest.approx(scores)


def test_short_texts_use_learned_and_refined_weights(spark, monkeypatch):
    random = np.random.default_rng(7)
    vocabulary = ["".join(map(chr, random.integers(97, 123, 6))) for _ in range(300)]
    texts = [" ".join(random.choice(vocabulary, 40)) for _ in range(400)]
    pairs, counts, _ = context_mixing.count_contexts(spark.createDataFrame([(text,) for text in texts[:300]], "text string"))
    learned = context_mixing.learn_weights(pairs)
    untrained = np.repeat(np.array(context_mixing.UNTRAINED_WEIGHTS)[:, None], 8, axis=1)
    assert len(np.unique(learned.round(3), axis=1).T) == 8

    unseen = text_bytes(pa.array(texts[300:]))
    assert np.diff(unseen.offsets).max() < 512
    refined = context_mixing.text_bits(unseen, [counts], untrained).sum()
    monkeypatch.setattr(context_mixing, "RATE", 0)
    fixed = context_mixing.text_bits(unseen, [counts], untrained).sum()
    assert refined < fixed and context_mixing.text_bits(unseen, [counts], learned).sum() < fixed


def test_quality_learns_shouting(spark):
    texts = [(i, " ".join(f"{'AB!!' if i % 3 == 0 else 'ab'}{(i * k) % 50}" for k in range(1, 40))) for i in range(300)]
    docs = spark.createDataFrame([*texts, (1000, None)], "doc_id bigint, text string")
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i, _ in texts] + [(None, 1), (5000, None)], "doc_id bigint, quality int")
    scored = {row.doc_id: row for row in quality_scores(docs, labels).collect()}
    assert all(scored[i].predicted == int(i % 3 > 0) for i, _ in texts if scored[i].held_out)
    assert 0 < scored[1000].score < 1
    assert {row.score for row in quality_scores(docs, labels.limit(0)).collect()} == {0.5}
    assert drop_poor_quality(docs, labels).columns == docs.columns


@pytest.mark.parametrize("values", [[], [0], [5, 5, 5], [0, 1, 2, 1 << 40], sorted(int(x) for x in np.random.default_rng(3).integers(0, 9999, 700))])
def test_elias_fano_returns_every_number(values):
    coded = EliasFano.encode(np.array(values, np.uint64))
    assert coded.values().tolist() == values == [coded.select(i) for i in range(len(values))]
