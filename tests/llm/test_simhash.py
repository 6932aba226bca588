from __future__ import annotations

import random

import pytest
import xxhash
from pyspark.sql import functions as F

from churnkit.llm import simhash
from tests.llm.conftest import prose


def plain_fingerprint(text):
    """Bit by bit, from the definition."""
    words = (text or "").translate({i: i + 32 for i in range(65, 91)})
    words = [w for w in __import__("re").split(r"[\x20\x09-\x0D]+", words) if w]
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 3]), 42) for i in range(max(1, len(words) - 2))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(prints):
    """Smallest reachable key of each key, comparing all pairs."""
    root = {k: k for k in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 3 and root[b] < root[a]:
                    root[a], changed = root[b], True
    return root


def near_and_far_texts():
    texts = {i: prose(i, 60) for i in range(20)}
    for i in range(20, 60):
        words = texts[i % 10].split()
        for _ in range(i % 4):
            words[random.Random(i).randrange(len(words))] = "changed"
        texts[i] = " ".join(words)
    return texts | {60: None, 61: "", 62: " \n\t", 63: "one", 64: "One two", 65: "ONE two", 66: "É é É", 67: prose(3, 30_000)}


def test_groups_equal_all_pairs(spark, documents):
    texts = near_and_far_texts()
    prints = {i: plain_fingerprint(t) for i, t in texts.items()}
    want = plain_components(prints)
    got = simhash.near_duplicate_groups(documents(texts.items())).collect()
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in got} == {i: (f"{prints[i]:016x}", want[i]) for i in texts}
    assert len(got) == len(texts)


@pytest.mark.parametrize("max_bits", [2, 3])
def test_links_at_exact_distances(spark, max_bits):
    draw = random.Random(5)
    prints = {}
    for i in range(0, 400, 4):
        value = draw.getrandbits(64)
        for j in range(4):
            prints[i + j] = value
            for bit in draw.sample(range(64), draw.choice([1, 2, 3, 4])):
                value ^= 1 << bit
    signed = {v - (1 << 64) if v >> 63 else v for v in prints.values()}
    got = simhash.linked_fingerprints(spark.createDataFrame([(v,) for v in signed], "fingerprint long"), max_bits)
    root = {r.node: r.root for r in got.collect()}
    found = {frozenset(k for k in signed if root.get(k, k) == r) for r in {root.get(k, k) for k in signed}}
    groups = [{v} for v in signed]
    for v in signed:
        near = [g for g in groups if any(((v ^ w) & (1 << 64) - 1).bit_count() <= max_bits for w in g)]
        groups = [g for g in groups if g not in near] + [set().union(*near)]
    assert found == {frozenset(g) for g in groups}


def test_one_document_of_each_group_stays(spark, documents):
    a, b, c = prose(1, 50), prose(2, 50), prose(3, 50)
    docs = documents([(5, a), (2, a), (2, a), (9, b), (None, b), (None, c), (None, c), (7, None), (8, "")])
    docs = docs.withColumn("fingerprint", F.lit("mine")).withColumn("root", F.lit(1))
    kept = simhash.one_of_each_group(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0, r.text or "") for r in kept.collect()) == sorted([(2, a), (9, b), (0, c), (7, "")])


def test_no_rows(spark, documents):
    assert simhash.near_duplicate_groups(documents([])).count() == 0
    assert simhash.one_of_each_group(documents([])).count() == 0
