"""Inputs that are rare but real: long digit runs, dotted capitals, repeated ids, high rates. All made up for the tests."""

from __future__ import annotations

import random
from time import perf_counter

import numpy as np
import pyarrow as pa
import pytest

from linkrank.llm.decontamination import find_overlaps
from linkrank.llm.mixing import mix_sources
from linkrank.llm.neighbours import quality_scores
from linkrank.llm.personal_data import KINDS, find_spans
from linkrank.llm.sharding import assign_shards
from linkrank.llm.token_files import WordEncoder, encode_texts
from linkrank.llm.words import text_bytes


def test_a_million_digits_are_searched_in_linear_time():
    started = perf_counter()
    assert find_spans("7" * 1_000_000) == []
    assert perf_counter() - started < 20


@pytest.mark.parametrize("after", ["", " BIC MIDLGB22", " USD 5", " is mine"])
def test_an_account_ends_where_its_country_says(after):
    text = "IBAN: GB82 WEST 1234 5698 7654 32" + after
    assert (6, KINDS.index("account"), 33) in find_spans(text)


def test_word_memory_gives_the_tokenizers_ids(tmp_path):
    from tokenizers import Tokenizer, models, normalizers, pre_tokenizers

    # Folds letters and splits signs off, except where a combining mark stands before them.
    letters = {c: i for i, c in enumerate("abcdefghijklmnopqrstuvwxyz.,!?̇ı́é0123456789")}
    tokenizer = Tokenizer(models.WordLevel({"[UNK]": 99, **letters, "i̇.": 100, "i̇": 101}, unk_token="[UNK]"))
    tokenizer.normalizer = normalizers.Lowercase()
    tokenizer.pre_tokenizer = pre_tokenizers.Sequence(
        [pre_tokenizers.WhitespaceSplit(), pre_tokenizers.Split(pa_pattern(), "isolated")]
    )
    path = str(tmp_path / "vocabulary.json")
    tokenizer.save(path)
    rng = random.Random(1)
    texts = ["İ.", "DENİZLİ.", *("".join(rng.choice("aİıIé́.,! 7") for _ in range(12)) for _ in range(500))]
    ids, sizes = encode_texts(text_bytes(pa.array(texts)), WordEncoder(path), 1)
    ends = np.cumsum(sizes)
    for text, size, end in zip(texts, sizes, ends, strict=True):
        assert ids[end - size : end - 1].tolist() == tokenizer.encode(text, add_special_tokens=False).ids, text


def pa_pattern():
    from tokenizers import Regex

    return Regex(r"\p{M}[.,!?]+|\p{L}|[.,!?]|[0-9]")


def test_rows_that_cannot_be_split_further_share_the_deepest_shards(spark):
    docs = spark.range(3000).selectExpr("cast(7 as bigint) as doc_id", "repeat('x', 100) as text")
    sharded = assign_shards(docs, 150).groupBy("shard").count().collect()
    assert sum(row["count"] for row in sharded) == 3000


def test_quality_ignores_a_column_named_like_its_own(spark):
    rows = [(i, "good plain words here" if i % 2 else "zz 11 $$ zz 11", "?") for i in range(40)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, label string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(40)], "doc_id bigint, quality int")
    assert {(r.doc_id % 2, r.predicted) for r in quality_scores(docs, labels).collect()} == {(0, 0), (1, 1)}


def test_high_rates_draw_poisson_numbers_of_copies(spark):
    docs = spark.createDataFrame([(i, "t", "s") for i in range(60)], "doc_id bigint, text string, source string")
    counts = [row["count"] for row in mix_sources(docs, epochs=1000.0).groupBy("doc_id").count().collect()]
    assert len(counts) == 60
    assert abs(np.mean(counts) - 1000) < 5 * (1000 / 60) ** 0.5
    assert 600 < np.var(counts) < 1700


def most_equal(doc: list[str], item: list[str]) -> int:
    """The most equal words that any 13 words of one text and 13 of the other have place by place."""
    windows = ((a, b) for a in range(len(doc) - 12) for b in range(len(item) - 12))
    return max((sum(x == y for x, y in zip(doc[a : a + 13], item[b : b + 13])) for a, b in windows), default=0)


def test_overlaps_equal_a_direct_comparison_of_all_windows(spark):
    choice = random.Random(3)
    items = [[choice.choice("abcdefgh") for _ in range(choice.randrange(10, 30))] for _ in range(6)] + [["a"] * 30, ["a", "b"] * 12]
    docs = [["a"] * 40, ["b", "a"] * 20, ["a"] * 12, []]
    for number in range(40):
        copied = [word if choice.random() > 0.15 else "x" for word in items[number % len(items)]]
        docs.append([choice.choice("abcd") for _ in range(choice.randrange(20))] + copied + ["y"] * choice.randrange(3))
    found = find_overlaps(
        spark.createDataFrame([(i, " ".join(words)) for i, words in enumerate(docs)], "doc_id long, text string"),
        spark.createDataFrame([(i, ", ".join(words)) for i, words in enumerate(items)], "item_id long, text string"),
    )
    direct = {(d, i): most_equal(doc, item) for d, doc in enumerate(docs) for i, item in enumerate(items)}
    assert {(row.doc_id, row.item_id): row.equal_words for row in found.collect()} == {k: n for k, n in direct.items() if n >= 11}


def test_a_hundred_thousand_equal_words_meet_a_repetitive_item(spark):
    docs = spark.createDataFrame([(1, "ha " * 100_000), (2, "well " + "ha " * 11 + "then")], "doc_id long, text string")
    benchmark = spark.createDataFrame([(7, "ha " * 100)], "item_id long, text string")
    started = perf_counter()
    assert sorted((row.doc_id, row.equal_words) for row in find_overlaps(docs, benchmark).collect()) == [(1, 13), (2, 11)]
    assert perf_counter() - started < 60
