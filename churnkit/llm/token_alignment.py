"""Aligns the tokens that two tokenizers make of the same text.

Both cut a text into stretches of bytes. A token of one and a token of the other are
linked where their stretches overlap, and places at which tokens of both end cut the text
into groups. How often two ids are linked in the whole corpus tells which token of one
vocabulary stands for which of the other.

Each distinct text is tokenized and aligned once, however many documents hold it. Its
links count once for each of them, and every document gets the figures of its text.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnkit.llm.shared import checkpointed, small_batches, table, utf8

BYTE_VOCABULARY, PIECE_VOCABULARY = "byte_bpe_50k.json", "piece_bpe_32k.model"
#: Linked pairs of ids whose counts a worker holds at once (16 bytes each); more take more passes over the links.
PAIRS_AT_ONCE = 1 << 22
#: Bytes of text that are aligned together.
BLOCK_BYTES = 1 << 19
#: How the byte-level vocabulary cuts a text before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: A group's ids are joined by the first mark, its two sides by the second, groups by the third.
MARKS = (",", "|", ";")

_tokenizers: dict[tuple[str, str], _Tokenizers] = {}


class _Tokenizers:
    """Both vocabularies, with the bytes of every id."""

    def __init__(self, byte_path: str, piece_path: str):
        from sentencepiece import SentencePieceProcessor
        from tiktoken import Encoding
        from tokenizers import Tokenizer

        vocabulary = Tokenizer.from_file(byte_path)
        self.pieces = SentencePieceProcessor(model_file=piece_path)
        # Byte-level vocabularies write printable bytes as themselves, the others as characters from U+0100 on, in order.
        shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        byte_of = {chr(b): b for b in shown} | {chr(0x100 + n): b for n, b in enumerate(b for b in range(256) if b not in shown)}
        self.a_bytes = [bytes(byte_of[c] for c in vocabulary.id_to_token(i)) for i in range(vocabulary.get_vocab_size(with_added_tokens=False))]
        # Merges are numbered in the order in which they apply.
        self.bytewise = Encoding("bytes", pat_str=SPLIT, mergeable_ranks={b: i for i, b in enumerate(self.a_bytes)}, special_tokens={})
        ids = range(self.pieces.get_piece_size())
        self.b_bytes = [bytes([int(self.pieces.id_to_piece(i)[3:-1], 16)]) if self.pieces.is_byte(i)
                        else self.pieces.id_to_piece(i).replace("▁", " ").encode() for i in ids]
        self.a_sizes, self.b_sizes = (np.array([len(b) for b in held], dtype=np.int64) for held in (self.a_bytes, self.b_bytes))
        self.written = [f"{i}{mark}" for i in range(max(len(self.a_bytes), len(self.b_bytes))) for mark in MARKS]

    def encode(self, texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Ids of each text in both vocabularies; none where their bytes don't give the text, after a space, again."""
        for text, a, b in zip(texts, (self.bytewise.encode_ordinary(f" {t}") for t in texts), self.pieces.encode(texts, num_threads=1)):
            whole = b" " + text.encode()
            if not text or b"".join([self.a_bytes[i] for i in a]) != whole or b"".join([self.b_bytes[i] for i in b]) != whole:
                a = b = []
            yield np.array(a, dtype=np.int64), np.array(b, dtype=np.int64)


def _loaded(byte_path: str, piece_path: str) -> _Tokenizers:
    """One pair of tokenizers for each worker process, kept from task to task."""
    key = (byte_path, piece_path)
    if key not in _tokenizers:
        _tokenizers[key] = _Tokenizers(*key)
    return _tokenizers[key]


def _edges(sizes: list[int]) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)


def _aligned(tokenizers: _Tokenizers, texts: list[str]) -> Iterator[tuple]:
    """(n_a, n_b, n_groups, groups_sha256, links) of each text; a link is its two ids in one number, A before B."""
    encoded = list(tokenizers.encode(texts))
    a, b = (np.concatenate(ids) for ids in zip(*encoded))
    n_a, n_b = ([len(pair[side]) for pair in encoded] for side in (0, 1))
    # The texts stand one after the other; at the end of each, tokens of both sides end.
    a_ends, b_ends = np.cumsum(tokenizers.a_sizes[a]), np.cumsum(tokenizers.b_sizes[b])
    # Both ascend, so sorting only has to merge them; ends that both have stand twice.
    ends = np.sort(np.concatenate([a_ends, b_ends]), kind="stable")
    twice = np.diff(ends, prepend=-1) == 0
    cuts, ends = ends[twice], ends[~twice]
    links = (a[np.searchsorted(a_ends, ends)] * len(tokenizers.b_bytes) + b[np.searchsorted(b_ends, ends)]).astype(np.uint32)
    # Written out, a group's A ids come before its B ids, and a mark follows each id.
    a_group, b_group = np.searchsorted(cuts, a_ends), np.searchsorted(cuts, b_ends)
    a_place = np.arange(len(a)) + np.searchsorted(b_group, a_group)
    b_place = np.arange(len(b)) + np.searchsorted(a_group, b_group, side="right")
    marks = np.zeros(len(a) + len(b), dtype=np.int64)
    marks[a_place[np.diff(a_group, append=-1) != 0]] = 1
    marks[b_place[np.diff(b_group, append=-1) != 0]] = 2
    ids = np.empty_like(marks)
    ids[a_place], ids[b_place] = a, b
    written = [tokenizers.written[k] for k in (ids * len(MARKS) + marks).tolist()]

    a_at, b_at = _edges(n_a), _edges(n_b)
    end_of_text = np.concatenate([[0], a_ends])[a_at]
    link_at, cut_at = np.searchsorted(ends, end_of_text, side="right"), np.searchsorted(cuts, end_of_text, side="right")
    for k in range(len(texts)):
        text = "".join(written[a_at[k] + b_at[k]:a_at[k + 1] + b_at[k + 1]])[:-1]
        yield (n_a[k], n_b[k], int(cut_at[k + 1] - cut_at[k]), hashlib.sha256(text.encode()).hexdigest() if text else "",
               links[link_at[k]:link_at[k + 1]].tobytes())


def _text_key() -> Column:
    return F.unhex(F.sha2("text", 256))


FIGURES = "n_a long, n_b long, n_groups long, groups_sha256 string"


def _aligned_texts(docs: DataFrame, byte_path: str, piece_path: str) -> DataFrame:
    """One row for each distinct text: key, copies, its figures and links."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizers = _loaded(byte_path, piece_path)
        names = ["key", "copies", *(c.split()[0] for c in FIGURES.split(", ")), "links"]
        for batch in small_batches(batches, 500):
            texts = [t.decode() for t in batch.column(2).to_pylist()]
            sizes = np.cumsum([len(t) for t in texts]) // BLOCK_BYTES
            for start, end in zip(firsts := np.flatnonzero(np.diff(sizes, prepend=-1)), [*firsts[1:], len(texts)]):
                own = batch.slice(start, end - start)
                yield pa.record_batch([own.column(0), own.column(1), *map(pa.array, zip(*_aligned(tokenizers, texts[start:end])))], names)

    texts = docs.where("text <> ''").groupBy("text").agg(F.count("*").alias("copies"))
    return texts.select(_text_key().alias("key"), "copies", utf8("text").alias("text")).mapInArrow(
        run, f"key binary, copies long, {FIGURES}, links binary")


def linked_pairs(texts: DataFrame) -> DataFrame:
    """(pair, n) for every two ids linked anywhere: how many links of the corpus hold them, copies of texts included."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, counts = np.zeros(0, dtype=np.uint32), np.zeros(0, dtype=np.int64)

        def gathered(links: list[np.ndarray], times: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
            pairs, at = np.unique(np.concatenate(links), return_inverse=True)
            # Sums below 2**53 are exact in doubles; a task's are far below.
            return pairs, np.bincount(at, np.concatenate(times), len(pairs)).astype(np.int64)

        for batch in small_batches(batches, 500):
            links = [np.frombuffer(x.as_py(), np.uint32) for x in batch.column(0)]
            times = np.repeat(batch.column(1).to_numpy(), [len(x) for x in links])
            held, counts = gathered([held, *links], [counts, times])
            if len(held) > PAIRS_AT_ONCE:
                yield pa.record_batch([pa.array(held, pa.int64()), pa.array(counts)], ["pair", "n"])
                held, counts = held[:0], counts[:0]
        yield pa.record_batch([pa.array(held, pa.int64()), pa.array(counts)], ["pair", "n"])

    return texts.select("links", "copies").mapInArrow(run, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))


def _sums(texts: DataFrame, pairs: DataFrame, n_pieces: int) -> DataFrame:
    """(key, n_links, n_best, count_sum) for every text.

    The counts are looked up in the workers, a bounded part of them at a time.
    """
    spark = texts.sparkSession
    highest = pairs.groupBy((F.col("pair") % n_pieces).alias("b")).agg(F.max("n").alias("most"))
    rated = checkpointed(pairs.join(highest, F.col("pair") % n_pieces == F.col("b"))
                         .select("pair", "n", (F.col("n") == F.col("most")).alias("best")))
    parts = -(-rated.count() // PAIRS_AT_ONCE) or 1
    found = None
    for part in range(parts):
        own = rated.where(F.pmod(F.hash("pair"), F.lit(parts)) == part).orderBy("pair").toArrow()
        sent = spark.sparkContext.broadcast((own["pair"].to_numpy().astype(np.uint32), own["n"].to_numpy(), own["best"].to_numpy()))

        def run(batches: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            pairs, counts, best = sent.value
            for batch in small_batches(batches, 500):
                rows = []
                for x in batch.column(1):
                    links = np.frombuffer(x.as_py(), np.uint32)
                    at = np.searchsorted(pairs, links)
                    at = at[pairs[np.minimum(at, len(pairs) - 1)] == links] if len(pairs) else at[:0]
                    rows.append((len(links), int(best[at].sum()), int(counts[at].sum())))
                yield pa.record_batch([batch.column(0), *(pa.array(c, pa.int64()) for c in zip(*rows))], ["key", "n_links", "n_best", "count_sum"])

        sums = texts.select("key", "links").mapInArrow(run, "key binary, n_links long, n_best long, count_sum long")
        found = sums if found is None else found.union(sums)
    return found if parts == 1 else found.groupBy("key").agg(F.max("n_links").alias("n_links"), *(F.sum(c).alias(c) for c in ("n_best", "count_sum")))


def aligned_documents(docs: DataFrame, byte_path: str, piece_path: str) -> DataFrame:
    """Figures on how the two vocabularies cut each text of ``docs`` (doc_id, text).

    - n_a, n_b: tokens of the byte-level vocabulary (A) and of the piece vocabulary (B);
    - n_groups: stretches between places where tokens of both end;
    - n_links: overlapping pairs of tokens;
    - n_best: links whose two ids are linked as often in the corpus as any with that B id;
    - count_sum: how often the ids of a link are linked in the corpus, summed over the links;
    - groups_sha256: hash of the ids by group, written as ``a1,a2|b1;a3|b2,b3``.

    A text that one of the vocabularies can't give back byte for byte, or a null or empty one,
    has zeros and an empty hash, and its links count nowhere. Repeated rows and null doc_ids
    are rows like any other; other columns are ignored.
    """
    texts = checkpointed(_aligned_texts(docs, byte_path, piece_path))
    n_pieces = len(_loaded(byte_path, piece_path).b_bytes)
    sums = _sums(texts, checkpointed(linked_pairs(texts)), n_pieces)
    # Kept before they meet the documents, so that Spark can split a text that very many of them hold.
    figures = checkpointed(texts.drop("links", "copies").join(sums, "key"))
    counts = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]
    return (docs.select(F.col("doc_id").cast("long"), _text_key().alias("key")).join(figures, "key", "left")
            .select("doc_id", *(F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in counts),
                    F.coalesce("groups_sha256", F.lit("")).alias("groups_sha256")))


def document_alignment(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token alignment of the whole documents table; vocabularies are in TOKENIZER_DIR unless a folder is given."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return aligned_documents(table(spark, data_dir, "documents"), f"{folder}/{BYTE_VOCABULARY}", f"{folder}/{PIECE_VOCABULARY}")
