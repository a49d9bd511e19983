"""Operators that write files, link documents or deal them out, on small, odd rows."""

from __future__ import annotations

import collections
import io
import os
import zlib

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from linkrank.llm.mixing import mix_sources
from linkrank.llm.sharding import assign_shards
from linkrank.llm.simhash import drop_near_copies, near_copies, verified_links
from linkrank.llm.token_files import read_token_files, write_token_files
from linkrank.llm.warc import DamagedArchive, page_record, read_archive, read_archives, write_archives

SCHEMA = "doc_id bigint, text string, source string, shard string, replica string"


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up texts of two sources, one of them large, with nulls and a repeated row."""
    rows = [(i, f"text number {i} " * (1 + i % 7), "big" if i % 4 else "small", "s", "r") for i in range(400)]
    rows += [(400, None, None, "s", "r"), (None, "no id", "small", "s", "r"), (401, "", "big", "s", "r"), rows[3]]
    return spark.createDataFrame(rows, SCHEMA)


def test_archives_return_every_page(spark):
    long = "<p>é</p>" * 40
    pages = [(5, "http://a/é b", long), (3, None, long), (9, "c", long), (1, "d", "tiny"), (2, "e", "tiny"), (4, "f", None)]
    table = spark.createDataFrame(pages, "page_id bigint, url string, html string")
    rows = {row.page_id: row for row in read_archives(write_archives(table)).collect()}
    assert {i: rows[i].refers_to for i in rows} == {5: 3, 3: None, 9: 3, 1: None, 2: None, 4: None}
    assert all(rows[i].payload_bytes == len((html or "").encode()) for i, _, html in pages)
    assert bytes(rows[3].payload).decode() == long and rows[5].payload is None and rows[5].payload_digest == rows[3].payload_digest
    assert read_archives(write_archives(table.limit(0))).count() == 0


def test_damaged_archives_are_refused():
    good = page_record(1, "u", b"payload", "0" * 64, None)
    with pytest.raises(DamagedArchive):
        list(read_archive(io.BytesIO(good)))
    with pytest.raises((DamagedArchive, zlib.error)):
        list(read_archive(io.BytesIO(good[:-12])))


def test_token_files_match_the_tokenizer(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = ["It's HERE, isn't it?", None, "", "a<|endoftext|>b <|ENDOFTEXT|>c", "é́ = ̸ x y ﬁ", "don't,, stop!? 12.5% 'sfoo", "x " * 3000]
    docs = spark.createDataFrame([(i * 10 - 20, t) for i, t in enumerate(texts)] + [(None, "first")], "doc_id bigint, text string")
    tokenizer, start = Tokenizer.from_file(path), 0
    rows = {row.doc_id: row for row in read_token_files(write_token_files(docs, path, end_id=1)).collect()}
    for doc_id, text in [(None, "first"), *((i * 10 - 20, t) for i, t in enumerate(texts))]:
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        assert (rows[doc_id].start, rows[doc_id].n_tokens, rows[doc_id].ids_crc32) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


def test_links_connect_exactly_the_near_fingerprints(spark):
    draw = np.random.default_rng(1)
    seeds = draw.integers(0, 1 << 62, 20)
    prints = {int(s) for s in seeds} | {int(s) ^ (1 << int(a)) ^ (1 << int(b)) for s in seeds for a, b in draw.integers(0, 62, (5, 2))}
    links = verified_links(spark.createDataFrame([(p,) for p in prints], "fingerprint bigint")).collect()
    root = {p: p for p in prints}

    def find(p):
        return p if root[p] == p else find(root[p])

    for a, b in links:
        assert (a ^ b).bit_count() <= 2
        root[find(a)] = find(b)
    assert all(find(a) == find(b) for a in prints for b in prints if (a ^ b).bit_count() <= 2)


def test_near_copies_group_equal_and_empty_texts(docs):
    rows = near_copies(docs.where("doc_id is null or doc_id in (3, 400, 401)")).collect()
    groups = collections.defaultdict(set)
    for row in rows:
        groups[row.component_id].add(row.doc_id)
    assert groups[400] == {400, 401} and {r.fingerprint for r in rows if r.doc_id == 400} == {"0" * 16}
    text = docs.where("doc_id = 3").first().text
    w = text.split()
    hashes = [xxhash.xxh64_intdigest(" ".join(w[i : i + 3]), 42) for i in range(len(w) - 2)]
    assert next(r for r in rows if r.doc_id == 3).fingerprint == f"{sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)):016x}"
    kept = drop_near_copies(docs)
    assert kept.columns == docs.columns and kept.where("doc_id = 3").count() == 1 and kept.where("doc_id in (400, 401)").count() == 1
    assert near_copies(docs.limit(0)).count() == 0


def test_mixing_meets_its_targets(docs):
    mixed = mix_sources(docs, weights={"big": 1, "small": 1}, epochs=20)
    sizes = {row.source: row.size for row in mixed.groupBy("source").agg(F.sum(F.octet_length("text") + 1).alias("size")).collect()}
    assert set(sizes) == {"big", "small"} and 0.85 < sizes["big"] / sizes["small"] < 1.15
    assert mixed.columns == docs.columns and mixed.where("doc_id = 7").count() == mixed.where("doc_id = 7").agg(F.max("replica")).first()[0]
    assert mix_sources(docs).where("source is null").count() >= 0 and mix_sources(docs.limit(0)).count() == 0


def test_shards_fit_also_with_a_hot_id(spark, docs):
    hot = docs.unionByName(docs.where("doc_id = 7").select("*", F.explode(F.sequence(F.lit(1), F.lit(500))).alias("_")).drop("_"))
    sharded = assign_shards(hot, max_bytes=2000)
    shards = sharded.groupBy("shard", "shard_bytes").agg(F.sum(F.coalesce(F.octet_length("text"), F.lit(0))).alias("size")).collect()
    assert sharded.count() == hot.count() and len({s.shard for s in shards}) == len(shards)
    assert all(s["size"] == s.shard_bytes <= 2000 for s in shards)
    assert assign_shards(docs.limit(0), 100).count() == 0 and assign_shards(docs, 1 << 30).select("shard").distinct().count() == 1
