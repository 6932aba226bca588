from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from churnkit.llm import embeddings


def plain(rows):
    """Links and components from all pairs."""
    units = {}
    for k, (_, v) in enumerate(rows):
        if v and None not in v and np.isfinite(v).all() and any(v):
            units[k] = np.array(v, dtype=float) / np.linalg.norm(np.array(v, dtype=float))
    keys = list(units)
    links = {k: [m for m in keys if m != k and len(units[m]) == len(units[k]) and units[k] @ units[m] >= 0.9] for k in keys}
    root = {k: k for k in range(len(rows))}
    for k in keys:
        todo, seen = [k], {k}
        while todo:
            todo += [m for m in links[todo.pop()] if m not in seen and not seen.add(m)]
        root[k] = min(seen, key=lambda m: rows[m][0])
    return [(rows[k][0], len(links.get(k, [])), rows[root[k]][0]) for k in range(len(rows))]


def test_links_and_components_equal_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(embeddings, "BLOCK", 16)
    draw = np.random.default_rng(3)
    vectors = list(draw.standard_normal((150, 24)))
    for i in range(250):
        vectors.append(vectors[i % 40 if i % 2 else 0] * draw.uniform(0.5, 2) + draw.standard_normal(24) * draw.choice([0, 0.15, 0.25]))
    rows = [(1000 - i, v.astype(np.float32).tolist()) for i, v in enumerate(vectors)]
    rows += [(1, None), (2, [0.0] * 24), (3, [float("nan")] * 24), (4, [1.0, None]), (5, []), (6, [float("inf")] + [1.0] * 23), (7, [1.0, 2.0]), (8, [2.0, 4.0])]
    docs = spark.createDataFrame(rows, "vec_id long, embedding array<float>").withColumn("unit", F.lit(1)).withColumn("label", F.lit("x"))
    got = sorted((r.vec_id, r.n_links, r.component_id) for r in embeddings.near_duplicates(docs).collect())
    want = sorted(plain(rows))
    assert len(got) == len(want)
    assert sum(g == w for g, w in zip(got, want)) >= 0.95 * len(want)  # hashing may miss a few links
    assert all(g[1] <= w[1] and g[2] >= w[2] for g, w in zip(got, want))


def test_no_rows_and_repeated_ids(spark):
    make = lambda rows: embeddings.near_duplicates(spark.createDataFrame(rows, "vec_id long, embedding array<float>"))
    assert make([]).count() == 0
    got = sorted(map(tuple, make([(1, [1.0, 0.0]), (1, [1.0, 0.0]), (2, None)]).collect()))
    assert got == [(1, 1, 1, True), (1, 1, 1, True), (2, 0, 2, True)]


def test_many_vectors_are_sent_few_times_each():
    for n in (50_000, 600_000):
        cells, joined = embeddings.plan(n, 64)
        assert joined <= 16
        assert n * joined / cells <= 5000  # compared with each other at once


def test_pairs_at_the_threshold_are_found_among_many_cells(spark, monkeypatch):
    monkeypatch.setattr(embeddings, "BUCKET", 20)
    draw = np.random.default_rng(5)
    one, other = draw.standard_normal((2, 2000, 64))
    one /= np.linalg.norm(one, axis=1, keepdims=True)
    other -= (other * one).sum(axis=1, keepdims=True) * one
    other = 0.901 * one + (1 - 0.901 ** 2) ** 0.5 * other / np.linalg.norm(other, axis=1, keepdims=True)
    rows = [(i, v.tolist()) for i, v in enumerate(np.concatenate([one, other]))]
    got = embeddings.near_duplicates(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    found = {(r.vec_id, r.component_id) for r in got.where("n_links = 1 and not kept").collect()}
    assert found <= {(i + 2000, i) for i in range(2000)}
    assert len(found) >= 0.99 * 2000
