"""Rows that the tests of the corpus operators build themselves."""

from __future__ import annotations

import random

import pytest

WORDS = ("the of and to in is that it was for on are with as be at by this had not but from or have "
         "river stone window market garden letter winter silver morning village").split()


def prose(seed: int, words: int) -> str:
    """Made-up sentences, the same for the same seed."""
    draw = random.Random(seed)
    out = []
    while len(out) < words:
        sentence = [draw.choice(WORDS) + draw.choice(["", "", "s", "er", "ing", "ed"]) for _ in range(draw.randint(4, 12))]
        out += [sentence[0].capitalize(), *sentence[1:-1], sentence[-1] + "."]
    return " ".join(out[:words])


DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture
def documents(spark):
    """Builds a documents table from (doc_id, text) pairs."""
    return lambda rows, lang="en": spark.createDataFrame(
        [(i, t, lang, "made-up", len(t or "")) for i, t in rows], DOCUMENTS)
