"""Byte-level BPE: encoding by a finite-state transducer that is built as texts need it.

The encoding of a text's first i bytes ends with one token, and which one depends on
few bytes before it. A state therefore holds the places where a token can start that
ends in later bytes, and the tokens up to each of them. Reading a byte leads to another
state and emits the tokens that all places have in common by then. States and their
transitions are made when first reached and kept for the texts that follow.
"""

from __future__ import annotations

import base64
import codecs
import hashlib
import os
from bisect import insort
from collections.abc import Iterable, Iterator
from functools import cache
from itertools import batched, chain
from typing import NamedTuple

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnkit.llm.shared import small_batches, table, utf8

RANKS = "byte_bpe_multi_50k.tiktoken"
#: How texts are split before merging, as the vocabulary's makers give it.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: States, and encoded pieces, that a worker keeps before it starts anew.
KNOWN_STATES = 300_000
KNOWN_PIECES = 600_000
BYTES = [bytes((i,)) for i in range(256)]


class State(NamedTuple):
    """What the transducer remembers between two bytes.

    ``tail``: the last bytes, as far as later ones can still regroup them. ``places``: where
    in them a token can start that ends in later bytes; the last one is their end.
    ``paths``: for each place the tokens up to it that aren't emitted yet, after the last
    one that is (-1 where there is none, or no place needs it).
    """

    tail: bytes
    places: tuple[int, ...]
    paths: tuple[tuple[int, ...], ...]


FIRST = State(b"", (0,), ((-1,),))


class ByteBpe(dict):
    """Maps a piece of text, as SPLIT makes them, to its token ids."""

    def __init__(self, path: str):
        with open(path, "rb") as lines:
            self.ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
        self.bytes_of = {r: t for t, r in self.ranks.items()}
        self.written = {r: str(r) for r in self.bytes_of}
        #: What a longer token can start with.
        self.starts = {t[:n] for t in self.ranks for n in range(1, len(t))}
        self.split = regex.compile(SPLIT).findall
        self._halves: dict[int, tuple[int, int] | None] = {}
        self._beside: dict[tuple[int, int], bool] = {}
        self._start_anew(FIRST)

    def _start_anew(self, state: State) -> int:
        """Forget all states but the first and this one, whose number is returned."""
        self.states: list[State] = []
        self.numbers: dict[State, int] = {}
        #: By state and byte: the next state, and the tokens emitted on the way. A state's number leaves room for the byte.
        self.steps: dict[int, tuple[int, tuple[int, ...]]] = {}
        self._beside.clear()
        self._number(FIRST)
        return self._number(state)

    def _number(self, state: State) -> int:
        number = self.numbers.setdefault(state, len(self.states) << 8)
        if number >> 8 == len(self.states):
            self.states.append(state)
        return number

    def halves(self, token: int) -> tuple[int, int] | None:
        """The two tokens that merging joins last to make this one; itself twice for a single byte, None if merging never makes it."""
        if token not in self._halves:
            data = self.bytes_of[token]
            parts = [data[i:i + 1] for i in range(len(data))]
            while len(parts) > 2:
                rank, at = min((self.ranks.get(a + b, token), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
                if rank >= token:
                    break
                parts[at:at + 2] = [parts[at] + parts[at + 1]]
            self._halves[token] = None if len(parts) > 2 else (self.ranks[parts[0]], self.ranks[parts[-1]])
        return self._halves[token]

    def beside(self, left: int, right: int) -> bool:
        """Whether merging leaves the two tokens as they are, side by side.

        Goes back through the merges that made them, latest first. Between two of them,
        the tokens that then touch must not be a pair that would have been joined sooner.
        """
        known = self._beside.get((left, right))
        if known is None:
            a, b, until, known = left, right, len(self.bytes_of), True
            while True:
                joined = self.ranks.get(self.bytes_of[a] + self.bytes_of[b])
                if joined is not None and joined < until:
                    known = False
                    break
                a_parts, b_parts = self.halves(a), self.halves(b)
                a_made = a if a_parts[0] != a else -1
                b_made = b if b_parts[0] != b else -1
                if a_made < 0 and b_made < 0:
                    break
                if a_made > b_made:
                    a, until = a_parts[1], a_made
                else:
                    b, until = b_parts[0], b_made + 1
            self._beside[left, right] = known
        return known

    def _step(self, number: int, byte: int) -> tuple[int, tuple[int, ...]]:
        tail, places, paths = self.states[number >> 8]
        tail += BYTES[byte]
        for at, path in zip(places, paths):
            token = self.ranks.get(tail[at:])
            if token is not None and self.halves(token) and (path[-1] < 0 or self.beside(path[-1], token)):
                break
        path = *path, token
        ways = [(at, way) for at, way in zip(places, paths) if tail[at:] in self.starts]
        if ways:
            ways.append((len(tail), path))
            same, shortest = 1, min([len(way) for _, way in ways])
            while same < shortest and all([way[same] == path[same] for _, way in ways]):
                same += 1
            last = path[same - 1] if same == shortest else -1
            skip = ways[0][0]
            state = State(tail[skip:], tuple([at - skip for at, _ in ways]), tuple([(last, *way[same:]) for _, way in ways]))
        else:
            same, state = len(path), State(b"", (0,), ((token,),))
        step = self.steps[number | byte] = self._number(state), path[1:same]
        return step

    def _merged(self, data: bytes) -> tuple[int, ...]:
        """The tokens of a piece, by way of the transducer."""
        number, found = 0, []
        for start in range(0, len(data), 1 << 16):
            if len(self.states) > KNOWN_STATES:
                number = self._start_anew(self.states[number >> 8])
            known = self.steps.get
            for byte in data[start:start + (1 << 16)]:
                number, done = known(number | byte) or self._step(number, byte)
                if done:
                    found += done
        return (*found, *self.states[number >> 8].paths[-1][1:])

    def __missing__(self, piece: str) -> tuple[int, ...]:
        data = piece.encode("utf-8", "surrogateescape")
        whole = self.ranks.get(data)
        ids = self._merged(data) if whole is None else (whole,)
        if len(data) <= 64:
            if len(self) > KNOWN_PIECES:
                self.clear()
            self[piece] = ids
        return ids

    def encode(self, text: str) -> list[int]:
        return list(chain.from_iterable([self[piece] for piece in self.split(text)]))

    def decode(self, ids: Iterable[int], at_once: int = 1 << 16) -> Iterator[str]:
        """The text, part by part; a character whose bytes span two parts comes with the second."""
        machine = codecs.getincrementaldecoder("utf-8")("surrogateescape")
        for some in batched(ids, at_once):
            yield machine.decode(b"".join(map(self.bytes_of.__getitem__, some)))
        yield machine.decode(b"", True)


@cache
def byte_bpe(path: str) -> ByteBpe:
    """One transducer for each worker process; its states and pieces serve later tasks too."""
    return ByteBpe(path)


def encoded_and_decoded(docs: DataFrame, ranks_path: str) -> DataFrame:
    """(doc_id, n_tokens, ids_sha256, decoded_sha256) for every row of ``docs`` (doc_id, text).

    ids_sha256 is over the decimal ids joined by commas, decoded_sha256 over the UTF-8
    bytes of the text decoded from them. A null text is an empty one; null and repeated
    doc_ids are kept as they are.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = byte_bpe(ranks_path)
        for batch in small_batches(batches, 1000):
            rows = []
            for text in batch.column(1):
                ids = bpe.encode((text.as_py() or b"").decode("utf-8", "surrogateescape"))
                decoded = hashlib.sha256()
                for part in bpe.decode(ids):
                    decoded.update(part.encode("utf-8", "surrogateescape"))
                rows.append((len(ids), hashlib.sha256(",".join(map(bpe.written.__getitem__, ids)).encode()).hexdigest(), decoded.hexdigest()))
            n, sha, back = zip(*rows) if rows else ((), (), ())
            yield pa.record_batch([batch.column(0), pa.array(n, pa.int64()), pa.array(sha, pa.string()), pa.array(back, pa.string())],
                                  ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return (docs.select(F.col("doc_id").cast("long"), utf8("text").alias("text"))
            .mapInArrow(run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"))


def byte_bpe_round_trip(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode and decode every whole text of the documents table."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANKS)
    return encoded_and_decoded(table(spark, data_dir, "documents"), path)
