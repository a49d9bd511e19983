"""Near copies, the versioned manifest and ranked search against direct computations on texts made up for the tests."""

from __future__ import annotations

import math
import random
import re
from collections import Counter
from hashlib import sha256

from linkrank.llm.lexical_search import search_texts
from linkrank.llm.merkle import manifest_versions
from linkrank.llm.minhash import shingle_copies

ODD_TEXTS = [None, "", " \t\n", "one", "ONE", "one two three", "one two three", "a b c d e", "A b c d e f", "x " * 3000]


def copied_texts() -> list[str | None]:
    """Texts with variants that differ from them in one to eight of about 60 words."""
    rng = random.Random(3)
    texts: list[str | None] = list(ODD_TEXTS)
    for base in range(4):
        words = [f"w{base}_{i}" for i in range(60)]
        texts.append(" ".join(words))
        for copy in range(40):
            changed = list(words)
            for _ in range(rng.randint(0, 3)):
                start = rng.randrange(60)
                changed[start : start + 2] = [f"new{copy % 7}_{rng.randrange(5)}"] * rng.randint(0, 3)
            texts.append(" ".join(changed))
    return texts


def test_near_copies_equal_those_of_all_pairs(spark):
    texts = copied_texts()

    def shingles(text: str | None) -> set[tuple[str, ...]]:
        words = (text or "").lower().split()
        return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()

    sets = [shingles(text) for text in texts]
    root = list(range(len(texts)))
    for i, one in enumerate(sets):
        for j, other in enumerate(sets[:i]):
            if one and other and 100 * len(one & other) >= 85 * len(one | other):
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    docs = spark.createDataFrame([(i, text, 1, b"") for i, text in enumerate(texts)], "doc_id int, text string, node int, bands binary")
    rows = {r.doc_id: r for r in shingle_copies(docs).collect()}
    assert [rows[i].component_id for i in range(len(texts))] == root
    assert [rows[i].n_shingles for i in range(len(texts))] == [len(one) for one in sets]
    assert all(r.kept == (r.doc_id == r.component_id) for r in rows.values())
    assert 1 < len(set(root[10:])) < len(texts) - 10


def test_near_copies_of_repeated_and_empty_input(spark):
    schema = "doc_id bigint, text string"
    assert shingle_copies(spark.createDataFrame([], schema)).collect() == []
    rows = [(5, "a b c d e"), (5, "a b c d e"), (None, "a b c d e"), (None, "q r s t u v"), (7, None)]
    found = sorted(map(tuple, shingle_copies(spark.createDataFrame(rows, schema)).collect()), key=repr)
    assert found == sorted([(5, 1, 5, True)] * 2 + [(None, 1, 5, False), (None, 2, None, True), (7, 0, 7, True)], key=repr)


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def reduced(nodes: list[str]) -> str:
    while len(nodes) > 1:
        nodes = [digest("".join(nodes[i : i + 16])) for i in range(0, len(nodes), 16)]
    return nodes[0]


def test_versions_equal_trees_built_anew(spark):
    rows = [(i, "many", digest(str(i)), digest(f"changed {i}") if i % 1999 == 0 else None) for i in range(4099)]
    rows += [(1, None, digest("n"), None), (1, "one", digest("o"), digest("o")), (1, "one", digest("p"), digest("q")), (None, "é", digest("e"), None)]
    found = manifest_versions(spark.createDataFrame(rows, "doc_id bigint, source string, leaf string, changed string")).collect()
    groups: dict[str | None, list[str]] = {}
    for _, source, leaf, _ in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[2])):
        groups.setdefault(source, []).append(leaf)
    order = [None, "many", "one", "é"]
    root = reduced([reduced(groups[source]) for source in order])
    assert len(found) == len(rows) and {r.root for r in found} == {root}
    by_leaf = {r.leaf: r for r in found}
    for _, source, leaf, changed in rows:
        anew = dict(groups)
        anew[source] = [changed if changed and node == leaf else node for node in groups[source]]
        row = by_leaf[leaf]
        if changed:
            expected = reduced([reduced(anew[name]) for name in order])
            assert (row.folded_root, row.copied_nodes[-1], row.verified) == (expected, expected, changed == leaf)
        else:
            assert row.folded_root == root and row.verified and row.copied_nodes is None
        assert row.subroot == (reduced(groups[source]) if changed else row.subroot)
    # The only leaf of the group before all others: beside its path lie just the other groups' roots.
    assert by_leaf[digest("n")].proof_sha256 == digest("".join(reduced(groups[source]) for source in order[1:]))


def test_manifest_of_no_rows_is_empty(spark):
    assert manifest_versions(spark.createDataFrame([], "doc_id bigint, source string, leaf string, changed string")).collect() == []


def test_search_ranks_like_direct_scoring(spark):
    rng = random.Random(8)
    common, rare = [f"c{i}" for i in range(12)], [f"r{i}" for i in range(400)]
    texts = [" ".join(rng.choice(common if rng.random() < 0.7 else rare) for _ in range(rng.randint(1, 60))) for _ in range(600)]
    texts += [None, "", "?!", "É-é c1", texts[0], texts[0]]
    items = [(i, " ".join(rng.choices(common + rare[:60], k=12))) for i in range(15)] + [(90, None), (91, "unseen"), (92, "É C1 c1")]

    def terms(text: str | None) -> list[str]:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        return re.findall("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+", lower)

    counted = {i: Counter(terms(text)) for i, text in enumerate(texts) if terms(text)}
    n, total = len(counted), sum(sum(c.values()) for c in counted.values())
    expected = []
    for item, text in items:
        scores: Counter[int] = Counter()
        for term in terms(text):
            held = [i for i, c in counted.items() if term in c]
            weight = math.floor(1000 * math.log((2 * n + 2) / (2 * len(held) + 1)))
            for i in held:
                norm = 75 + 25 * counted[i].total() * n // total
                scores[i] += weight * (10**9 * counted[i][term] // (1000 * counted[i][term] + 12 * norm))
        best = sorted(((-s, i) for i, s in scores.items() if s > 0))[:20]
        expected += [(item, rank, i, -s) for rank, (s, i) in enumerate(best, 1)]
    docs = spark.createDataFrame([(i, text, "x") for i, text in enumerate(texts)], "doc_id bigint, text string, score string")
    asked = spark.createDataFrame([*items, items[0]], "item_id bigint, text string")
    assert sorted(map(tuple, search_texts(docs.repartition(3), asked).collect())) == expected
    assert search_texts(docs.limit(0), asked).collect() == search_texts(docs, asked.limit(0)).collect() == []
