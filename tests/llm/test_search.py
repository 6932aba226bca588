from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from churnkit.llm import search
from tests.llm.conftest import WORDS, prose


def plain_terms(text):
    lower = (text or "").translate({i: i + 32 for i in range(65, 91)})
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower)


def plain_ranking(docs, items, k):
    """Every document scored for every item, from the definition."""
    held = [(i, Counter(plain_terms(t))) for i, t in docs]
    sizes = [sum(c.values()) for _, c in held]
    n, total = sum(s > 0 for s in sizes), sum(sizes)
    df = Counter(t for _, c in held for t in c)
    out = []
    for item, text in dict.fromkeys(items):
        scored = []
        for (doc, c), size in zip(held, sizes):
            score = 0
            for t in plain_terms(text):
                if c[t]:
                    m = 75 + 25 * size * n // total
                    score += math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 12 * m))
            if score:
                scored.append((-score, doc is None, doc))
        out += [(item, rank, doc, -score) for rank, (score, _, doc) in enumerate(sorted(scored)[:k], 1)]
    return sorted(out, key=str)


def ranking(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


@pytest.mark.parametrize("documents_at_once,query_bytes", [(1 << 14, 4 << 20), (7, 300)])
def test_equals_scoring_every_document(spark, documents, monkeypatch, documents_at_once, query_bytes):
    monkeypatch.setattr(search, "DOCUMENTS_AT_ONCE", documents_at_once)
    monkeypatch.setattr(search, "QUERY_BYTES", query_bytes)
    draw = random.Random(1)
    texts = [prose(i, draw.choice([1, 5, 40, 200])) for i in range(150)] + [None, "", " \n\t", "...", "Émile42 émile42 ÉMILE42", "river " * 3000]
    # Copies score alike, so their order is that of the ids.
    docs = [*enumerate(texts), *((i + 1000, texts[i % 5]) for i in range(30))]
    draw.shuffle(docs)
    items = [(i, prose(1000 + i, 12)) for i in range(8)] + [(8, "émile42, river RIVER-stone"), (9, None), (10, "?!"), (11, "unheard"),
                                                          (12, " ".join(WORDS)), (12, " ".join(WORDS)), (None, "stone")]
    asked = spark.createDataFrame(items, "item_id long, text string")
    got = search.ranked_documents(documents(docs).repartition(5), asked, 6)
    assert ranking(got) == plain_ranking(docs, items, 6)


def test_odd_tables(spark, documents):
    asked = spark.createDataFrame([(1, "river stone")], "item_id long, text string")
    assert search.ranked_documents(documents([]), asked).count() == 0
    assert search.ranked_documents(documents([(1, "river")]), asked.where("false")).count() == 0
    assert search.ranked_documents(documents([(1, None)]), asked).count() == 0
    docs = [(2, "river"), (2, "river"), (None, "river"), (1, "stone age"), (3, "other words")]
    clashing = documents(docs)
    for name in ("query", "score", "rank", "item_id", "term", "n"):
        clashing, asked = clashing.withColumn(name, F.lit("mine")), asked if name == "item_id" else asked.withColumn(name, F.lit("mine"))
    got = search.ranked_documents(clashing, asked)
    assert ranking(got) == plain_ranking(docs, [(1, "river stone")], 20)
    assert got.dtypes == [("item_id", "bigint"), ("rank", "int"), ("doc_id", "bigint"), ("score", "bigint")]
