from __future__ import annotations

import hashlib
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from churnkit.llm import repeats
from tests.llm.conftest import prose


def plain(texts, length):
    """Looks up every stretch of the length in all texts."""
    data = [(t or "").encode() for t in texts]
    found = Counter(t[i:i + length] for t in data for i in range(len(t) - length + 1))
    for t in data:
        gone = bytearray(len(t))
        for i in range(len(t) - length + 1):
            if found[t[i:i + length]] > 1:
                gone[i:i + length] = b"\1" * length
        spans = sum(1 for i, g in enumerate(gone) if g and not (i and gone[i - 1]))
        yield len(t), sum(gone), spans, hashlib.sha256(bytes(c for c, g in zip(t, gone) if not g)).hexdigest()


def made_texts():
    draw = random.Random(4)
    shared = [prose(900 + i, 130) for i in range(4)]
    texts = [prose(i, draw.randint(20, 200)) for i in range(40)]
    for i in range(60):
        words = texts[i % 8].split()
        if i % 3:
            words[draw.randrange(len(words))] = "changed"
        texts.append(" ".join(words))
    for i in range(30):
        part = draw.choice(shared)
        cut = draw.randint(0, 500)
        texts.append(prose(i + 300, 30) + part[cut:cut + draw.randint(390, 420)] + prose(i + 400, 30))
    texts += [None, "", "x" * 1500, "ab" * 300, "é" * 450, prose(1, 50) * 4, shared[0][:399], shared[0][1:401], prose(77, 4000)]
    return texts


@pytest.mark.parametrize("kinds", [repeats.KINDS, 3])
def test_removes_what_a_full_search_removes(documents, monkeypatch, kinds):
    monkeypatch.setattr(repeats, "KINDS", kinds)
    monkeypatch.setattr(repeats, "WINDOWS_AT_ONCE", 5000)
    texts = made_texts()
    docs = documents(enumerate(texts)).withColumn("first", F.lit(1)).withColumn("_runs", F.lit("x"))
    got = {r.doc_id: tuple(r)[1:] for r in repeats.removed_passages(docs).collect()}
    assert got == dict(enumerate(plain(texts, 400)))


def test_repeated_rows_and_no_rows(documents):
    text = prose(1, 200)
    rows = [(1, text), (1, text), (None, prose(2, 200)), (3, None), (3, None)]
    got = repeats.removed_passages(documents(rows)).collect()
    assert sorted((r.doc_id or 0, r.n_bytes - r.n_removed) for r in got) == [(0, len(rows[2][1])), (1, 0), (1, 0), (3, 0), (3, 0)]
    assert repeats.removed_passages(documents([])).count() == 0
