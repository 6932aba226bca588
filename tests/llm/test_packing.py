from __future__ import annotations

import random
from collections import defaultdict
from itertools import combinations

import numpy as np
from tokenizers import Tokenizer

from churnkit.llm import packing, token_files
from tests.llm.conftest import prose


def padding(lengths, ends):
    return sum(min(e for e in ends if e >= n) - n for n in lengths)


def test_boundaries_have_the_least_padding():
    draw = random.Random(1)
    for buckets in (1, 2, 3, 4):
        lengths = [draw.choice([3, 5, 8, 9, 20, 21, 40, 90, 91]) for _ in range(50)]
        values, counts = np.unique(lengths, return_counts=True)
        ends = packing.best_boundaries(values, counts, values * counts, buckets)
        best = min(padding(lengths, [*some, max(lengths)]) for some in combinations(values[:-1].tolist(), buckets - 1))
        assert len(ends) == buckets and padding(lengths, ends) == best


def test_batches_are_full_and_hold_every_document(spark):
    draw = random.Random(2)
    lengths = [(draw.choice([i, None, 7]), draw.choice([1, 2, 50, 51, 900, 5000, draw.randint(1, 3000)])) for i in range(3000)] + [(1, 200_000)]
    rows = packing.packed(spark.createDataFrame(lengths, "doc_id long, n_tokens long"), 6, 10_000).collect()
    key = lambda x: (x[0] or -1, x[1])
    assert sorted(((r.doc_id, r.n_tokens) for r in rows), key=key) == sorted(lengths, key=key)
    batches = defaultdict(list)
    for r in rows:
        assert r.n_tokens <= r.padded_tokens
        batches[r.bucket, r.padded_tokens, r.batch].append(r.position)
    assert len({b for b, _, _ in batches}) == len({p for _, p, _ in batches}) == 6
    for (bucket, padded, batch), places in batches.items():
        size = max(1, 10_000 // padded)
        last = max(b for k, _, b in batches if k == bucket)
        assert sorted(places) == list(range(size)) or batch == last and sorted(places) == list(range(len(places)))


def test_lengths_and_no_rows(spark, documents):
    path = token_files.vocabulary_path()
    plain = Tokenizer.from_file(path)
    texts = {1: None, 2: "", 3: prose(1, 500), 4: "é!"}
    got = {r.doc_id: r.n_tokens for r in packing.with_lengths(documents(texts.items()), path).collect()}
    assert got == {i: len(plain.encode(t or "", add_special_tokens=False).ids) + 1 for i, t in texts.items()}
    assert packing.packed(packing.with_lengths(documents([]), path)).count() == 0
