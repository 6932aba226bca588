from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from churnkit.llm import token_alignment
from tests.llm.conftest import prose

FOLDER = os.environ["TOKENIZER_DIR"]
PATHS = f"{FOLDER}/{token_alignment.BYTE_VOCABULARY}", f"{FOLDER}/{token_alignment.PIECE_VOCABULARY}"


def plain_tokens(text):
    """(id, first byte, last byte) of the tokens of both vocabularies, or None where they don't give the text back."""
    a, b = Tokenizer.from_file(PATHS[0]), SentencePieceProcessor(model_file=PATHS[1])
    a.encode_special_tokens = True
    whole = f" {text}".encode()
    shown = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    hidden = [b for b in range(256) if b not in shown]
    byte_of = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}
    sides = []
    for ids, raw in ((a.encode(f" {text}", add_special_tokens=False).ids, lambda i: bytes(byte_of[c] for c in a.id_to_token(i))),
                     (b.encode(text), lambda i: bytes([int(b.id_to_piece(i)[1:-1], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode())):
        at, side = 0, []
        for i in ids:
            side.append((i, at, at + len(raw(i)) - 1))
            at += len(raw(i))
        if b"".join(map(raw, ids)) != whole:
            return None
        sides.append(side)
    return sides


def plain_alignment(docs):
    """Every pair of tokens compared, document by document."""
    links, groups = [], []
    for _, text in docs:
        sides = plain_tokens(text) if text else None
        a, b = sides or ([], [])
        links.append([(i, j) for i, s, e in a for j, t, f in b if s <= f and t <= e])
        ends = sorted({e for *_, e in a} & {e for *_, e in b})
        groups.append(";".join("|".join(",".join(str(i) for i, _, e in side if low < e <= high) for side in (a, b))
                               for low, high in zip([-1, *ends], ends)))
    counts = Counter(p for own in links for p in own)
    most = Counter()
    for (_, b), n in counts.items():
        most[b] = max(most[b], n)
    return sorted(((i, len({p for p in g.replace("|", ",").replace(";", ",").split(",") if p}) > 0, g.count(";") + 1 if g else 0, len(own),
                    sum(counts[p] == most[p[1]] for p in own), sum(counts[p] for p in own), hashlib.sha256(g.encode()).hexdigest() if g else "")
                   for (i, _), own, g in zip(docs, links, groups)), key=str)


def figures(df):
    return sorted(((r.doc_id, r.n_a > 0, r.n_groups, r.n_links, r.n_best, r.count_sum, r.groups_sha256) for r in df.collect()), key=str)


@pytest.mark.parametrize("pairs_at_once,block_bytes", [(1 << 22, 1 << 19), (150, 200)])
def test_equals_comparing_all_tokens(documents, monkeypatch, pairs_at_once, block_bytes):
    monkeypatch.setattr(token_alignment, "PAIRS_AT_ONCE", pairs_at_once)
    monkeypatch.setattr(token_alignment, "BLOCK_BYTES", block_bytes)
    texts = [prose(i, 25) for i in range(12)] + [None, "", " ", "a", "naïve café, Ærø 東京 🙂", "two  spaces\n\tand▁a mark", "<|endoftext|></s><s>", "\x00\x07", "é ﬁ ½"]
    docs = [*enumerate(texts), *((100 + i, texts[3]) for i in range(9)), (None, texts[4]), (0, texts[0])]
    random.Random(3).shuffle(docs)
    assert figures(token_alignment.aligned_documents(documents(docs).repartition(4), *PATHS)) == plain_alignment(docs)


def test_odd_tables(documents):
    empty = token_alignment.aligned_documents(documents([]), *PATHS)
    assert empty.count() == 0
    assert documents([(1, None)]).transform(lambda d: token_alignment.aligned_documents(d, *PATHS)).collect()[0][1:] == (0, 0, 0, 0, 0, 0, "")
    docs = documents([(1, "word " * 50_000), (2, "word")])
    for name in ("key", "copies", "n_a", "n_links", "pair", "links", "b"):
        docs = docs.withColumn(name, F.lit("mine"))
    got = {r.doc_id: r for r in token_alignment.aligned_documents(docs, *PATHS).collect()}
    # The last space is a token of its own.
    assert got[1].n_a == got[1].n_b == got[1].n_groups == 50_001
    assert got[2].count_sum == 50_001
