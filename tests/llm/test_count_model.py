from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from churnkit.llm import count_model
from tests.llm.conftest import prose


def split(text):
    lower = (text or "").translate({i: i + 32 for i in range(65, 91)})
    return [w for w in re.split(r"[\x20\x09-\x0D]+", lower) if w] + ["\0end"]


def test_filter_gives_counts_back_within_their_power_of_two():
    keys = count_model.mix(np.arange(1, 60_001, dtype=np.uint64))
    counts = np.repeat([1, 2, 3, 4, 9, 1000], 5000)
    packed = count_model.make_filter(keys[:30_000], counts, 20)
    got = count_model.read_filter(packed, keys, 20)
    exact = 1.5 * 2.0 ** np.floor(np.log2(counts)) - 0.5
    assert (got[:30_000] >= exact).all()
    assert (got[:30_000] == exact).mean() > 0.95 and (got[30_000:] == 0).all()


def test_probabilities_of_all_next_tokens_sum_to_one(spark, documents):
    texts = [prose(i, 60 + i) + f" rare{i} {'twice' * (i < 2)}" for i in range(150)]
    docs = documents(enumerate(texts))
    model = count_model.fit_weights(count_model.train(docs), docs)
    vocabulary = sorted({w for t in texts for w in split(t)[:-1]})
    for before in ("the", "stone", "rare7", "twice", "river.", "never-seen"):
        found, lengths = count_model.tokens([before.encode(), *(f"{before} {w}".encode() for w in [*vocabulary, "another-unseen"])])
        p = model.probabilities(found, lengths)[0]
        second = np.cumsum(lengths) - lengths + 1  # the end after the lone word, then each word after it
        assert abs(p[second].sum() - 1) < 0.01, before


def test_scores(spark, documents):
    texts = {i: prose(i % 150, 80) for i in range(200)} | {900: None, 901: "", 902: "É unseen-word É", 903: prose(1, 20_000)}
    phrases = prose(7, 400).split(". ")
    texts |= {i: " ".join(phrases[(i * k) % len(phrases)] for k in range(1, 12)) for i in range(1000, 1200)}
    docs = documents(texts.items())
    learned = docs.where("doc_id % 4 <> 0").withColumn("keys", F.lit(1))
    model = count_model.fit_weights(count_model.train(learned), learned)
    got = {r.doc_id: r for r in count_model.score(model, docs, F.col("doc_id")).collect()}
    assert got.keys() == texts.keys()
    counts = Counter(w for i, t in texts.items() if i % 4 for w in split(t))
    total, distinct = sum(counts.values()), len(counts)
    for i, text in texts.items():
        words = split(text)
        base = sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (distinct + 1))) for w in words)
        assert (got[i].n_tokens, got[i].n_known, got[i].train_tokens) == (len(words), sum(counts[w] > 0 for w in words), total)
        assert math.isclose(got[i].base_score, base, rel_tol=1e-9)
    share = lambda rows: sum(r.score for r in rows) / sum(r.base_score for r in rows)
    unseen = share([got[i] for i in range(52, 150, 4)])
    copied = share([got[i] for i in range(152, 200, 4)])  # their text is also among the learned ones
    phrased = share([got[i] for i in range(1000, 1200, 4)])
    assert phrased < 0.7 and copied < unseen


def test_no_rows(spark, documents):
    docs = documents([])
    model = count_model.fit_weights(count_model.train(docs), docs)
    assert count_model.score(model, docs, F.col("doc_id")).count() == 0
    assert count_model.score(model, documents([(1, "a b")]), F.col("doc_id")).first().n_known == 0
