"""Token files and byte-level BPE against the tokenizer libraries themselves."""

from __future__ import annotations

import hashlib
import os
import random
import zlib

import numpy as np
import tiktoken
from tokenizers import Tokenizer

from churnkit.llm import byte_bpe, token_files
from tests.llm.conftest import prose

ODD = ["", " ", "a", "A  b\n\n c\t", "é ́a ΣΑΣ  x\u0085y \x1cz 'sabc don't 'll İI", "<|endoftext|> x", "漢字かな 한글 \U0001F600",
       "!" * 500, "x" * 3000, " " * 900, "a\0b \0 \0\0 ́x ́ c\0"]


def texts():
    draw = random.Random(3)
    made = ["".join(draw.choices("abdeinorstß é漢\U0001F600.,'1 \n", k=200)) for _ in range(150)]
    return dict(enumerate([None, *ODD, *made, prose(1, 30_000), *(prose(i, 40) for i in range(30))]))


def test_token_files_hold_what_the_tokenizer_gives(spark, documents, scratch):
    path = token_files.vocabulary_path()
    plain = Tokenizer.from_file(path)
    plain.encode_special_tokens = True
    docs = texts()
    rows = list(docs.items())[::-1] + [(None, "no id"), (3, docs[3])]
    shards = token_files.write_token_files(documents(rows), scratch, path, shards=5)
    got = sorted(token_files.read_token_files(spark, scratch, path, shards).collect(), key=lambda r: r.start)
    start = 0
    assert len(got) == len(rows)
    for row, (i, text) in zip(got, sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0))):
        ids = [*plain.encode(text or "", add_special_tokens=False).ids, 1]
        assert (row.doc_id, row.start, row.n_tokens, row.ids_crc32) == (i, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    assert sum(os.path.getsize(f"{scratch}/ids-{k:05d}.bin") for k in range(shards)) == 2 * start


def test_no_documents_give_empty_files(spark, documents, scratch):
    path = token_files.vocabulary_path()
    shards = token_files.write_token_files(documents([]), scratch, path, shards=2)
    assert token_files.read_token_files(spark, scratch, path, shards).count() == 0


def test_byte_bpe_equals_the_library_and_decodes(documents):
    path = os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.RANKS)
    bpe = byte_bpe.ByteBpe(path)
    library = tiktoken.Encoding("made", pat_str=byte_bpe.SPLIT, mergeable_ranks=bpe.ranks, special_tokens={})
    docs = texts()
    got = {r.doc_id: r for r in byte_bpe.encoded_and_decoded(documents(docs.items()), path).collect()}
    for i, text in docs.items():
        ids = library.encode_ordinary(text or "")
        assert got[i].n_tokens == len(ids)
        assert got[i].ids_sha256 == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert got[i].decoded_sha256 == hashlib.sha256((text or "").encode()).hexdigest()


def test_decoding_in_parts_keeps_characters_whole():
    bpe = byte_bpe.ByteBpe(os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.RANKS))
    text = "漢字 \U0001F600 é"
    parts = list(bpe.decode(bpe.encode(text), at_once=1))
    assert "".join(parts) == text and all("�" not in p for p in parts)
