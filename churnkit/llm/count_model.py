"""A language model whose pair counts lie in a log-frequency Bloom filter.

Learned from all documents given:

- exact counts of single tokens;
- for each pair of neighbouring tokens, its count rounded to a power of two. The filter
  holds the pair once for each power up to that one. Asking for one power after another
  until an answer is no gives the count back;
- for each token, the sum of what the filter answers for all its successors.

The first question asks for so many bits that even all pairs of one token with the whole
vocabulary hardly ever get a wrong yes. Wrong answers to later questions are in the sums.
So the shares of a token's successors add up to one.

All is cut into shards by hash, in files below the checkpoint folder. Every worker reads
them from there one after another, once for each large block of text, and keeps as many as
fit in a fixed amount of memory. So the model may grow with the corpus.

A token's probability mixes its share among the successors of the token before it with
its overall share. The weight depends on how often the token before it occurs, and is the
one, out of a fixed list, that best predicts all training text when each token is left out
of the counts in turn.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace
from functools import lru_cache
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnkit.llm.shared import arrow_files, small_batches, table, utf8
from churnkit.llm.spans import blocks, mix, word_hashes
from churnkit.session import run_dir

#: Stands for the end of a document, and before its first token.
END = np.uint64(0x5851F42D4C957F2D)
#: Bits that a pair sets for each power of two after the first.
PROBES = 6
WEIGHTS = (0.0001, 0.001, 0.003, 0.01, 0.03, 0.1, 0.2, 0.35, 0.5, 0.7, 0.9)
LEVELS = 40
#: Bytes of the model that one worker keeps in memory, and tokens it handles at once.
MODEL_BYTES = 64 << 20
TOKENS = 1 << 21
#: Bytes of training text for each shard of the model.
SHARD_TEXT = 32 << 20
FOLDS = 5
#: What a row of the gathered counts holds.
SINGLE, FILTER, FOLLOWED = range(3)


def tokens(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all lower-cased words, an end after each text; and each text's number of tokens."""
    words, counts = word_hashes([t.lower() for t in texts])
    ends = np.cumsum(counts)
    return np.insert(words, ends, END), counts + 1


def token_blocks(texts: Iterable[bytes | None], most: int = TOKENS) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """``tokens`` of the texts in order, about ``most`` of them at once."""
    held, size = [], 0
    for some in blocks(texts):
        held.append(tokens(some))
        size += len(held[-1][0])
        if size >= most:
            joined, held, size = tuple(map(np.concatenate, zip(*held))), [], 0
            yield joined
    if held:
        yield tuple(map(np.concatenate, zip(*held)))


def preceding(found: np.ndarray) -> np.ndarray:
    """The token before each one; an end stands before the first of a text."""
    return np.concatenate([[END], found[:-1]])


def pairs(found: np.ndarray) -> np.ndarray:
    """Hash of each token with the one before it in its text."""
    return mix(preceding(found) * np.uint64(3) + found)


def _cut(keys: np.ndarray, shards: int) -> list[slice]:
    """The part of sorted hashes that belongs to each shard."""
    edges = np.searchsorted(keys, (np.arange(shards, dtype=object) * (1 << 64) // shards).astype(np.uint64)).tolist()
    return [slice(a, b) for a, b in zip(edges, [*edges[1:], len(keys)])]


def _distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An order that sorts the keys, and where in it each different key starts."""
    order = np.argsort(keys)
    keys = keys[order]
    return order, np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])[:len(keys)])


def _sums(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    return np.add.reduceat(values, starts) if len(starts) else values[:0]


def _walk(keys: np.ndarray, level: int) -> tuple[np.ndarray, np.ndarray]:
    """Where each key starts at a level, and how far it goes from one bit to the next."""
    start = mix(keys + np.uint64((level + 1) * 0xD6E8FEB86659FD93 % (1 << 64)))
    return start, mix(start)


def _slots(at: np.ndarray, bits: int) -> np.ndarray:
    return (at >> np.uint64(32)) * np.uint64(bits) >> np.uint64(32)


def _held(packed: np.ndarray, keys: np.ndarray, level: int, probes: int) -> np.ndarray:
    """Places of the keys that the filter holds at the level."""
    left = np.arange(len(keys))
    at, step = _walk(keys, level)
    for _ in range(probes):
        slots = _slots(at, len(packed) * 8)
        hit = packed[slots >> np.uint64(3)] >> (slots & np.uint64(7)).astype(np.uint8) & 1 == 1
        if not hit.all():
            left, at, step = left[hit], at[hit], step[hit]
        at = at + step
    return left


def make_filter(keys: np.ndarray, counts: np.ndarray, first_probes: int) -> np.ndarray:
    """Packed bits, half of them set, that hold each key at every level from 0 to log2 of its count."""
    levels = np.log2(np.maximum(counts, 1)).astype(np.int64)
    entries = len(keys) * first_probes + int(levels.sum()) * PROBES
    bits = np.zeros(int(max(64, entries / np.log(2))) // 8 * 8 + 8, dtype=bool)
    for level in range(int(levels.max(initial=-1)) + 1):
        keys, levels = keys[levels >= level], levels[levels >= level]
        at, step = _walk(keys, level)
        for _ in range(PROBES if level else first_probes):
            bits[_slots(at, len(bits))] = True
            at = at + step
    return np.packbits(bits, bitorder="little")


def read_filter(packed: np.ndarray, keys: np.ndarray, first_probes: int) -> np.ndarray:
    """The count of each key as the middle of its power-of-two range; 0 if the filter doesn't hold it."""
    counts = np.zeros(len(keys))
    left = np.arange(len(keys))
    for level in range(LEVELS):
        left = left[_held(packed, keys[left], level, PROBES if level else first_probes)]
        if not len(left):
            break
        counts[left] = 1.5 * 2 ** level - 0.5
    return counts


@dataclass(frozen=True)
class CountModel:
    """tokens, filters: path of each shard's files; weights: by ``level`` of the count of the token before."""

    tokens: tuple[str, ...]
    filters: tuple[str, ...]
    shard_bytes: int
    first_probes: int
    n_tokens: int
    n_distinct: int
    weights: tuple[float, ...] = ()

    def _read(self, files: tuple[str, ...], shard: int, columns: dict[str, type]) -> list[np.ndarray]:
        if not files[shard]:
            return [np.zeros(0, kind) for kind in columns.values()]
        kept = _kept(self.tokens)
        if found := kept.get((files[shard], shard)):
            return found
        store, path = arrow_files(files[shard])
        rows = pq.read_table(path, filesystem=store, columns=list(columns), filters=[("shard", "=", shard)], partitioning=None)
        found = [np.frombuffer(rows[name][0].as_buffer(), kind) for name, kind in columns.items()]
        if shard < MODEL_BYTES // max(1, self.shard_bytes):
            kept[files[shard], shard] = found
        return found

    def counts(self, found: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each token: its exact count, and the sum over its successors."""

        def answer(shard: int, own: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            keys, counts, sums = self._read(self.tokens, shard, {"keys": np.uint64, "counts": np.int64, "sums": np.float64})
            if not len(keys):
                return np.zeros(len(own), np.int64), np.zeros(len(own))
            at = np.minimum(np.searchsorted(keys, own), len(keys) - 1)
            known = keys[at] == own
            return np.where(known, counts[at], 0), np.where(known, sums[at], 0)

        return _looked_up(found, len(self.tokens), answer, np.int64, np.float64)

    def pair_counts(self, found: np.ndarray) -> np.ndarray:
        """For each token, the filter's count of it with the token before."""

        def answer(shard: int, own: np.ndarray) -> tuple[np.ndarray]:
            packed, = self._read(self.filters, shard, {"keys": np.uint8})
            return (read_filter(packed, own, self.first_probes) if len(packed) else np.zeros(len(own)),)

        return _looked_up(pairs(found), len(self.filters), answer, np.float64)[0]

    def shares(self, found: np.ndarray, lengths: np.ndarray, left_out: int = 0) -> tuple[np.ndarray, ...]:
        """For each token: overall share, share after the token before, ``level`` of that token, own count.

        left_out: 1 to take the token itself out of the counts.
        """
        count, followed = self.counts(found)
        together = self.pair_counts(found)
        end = lengths[0] - 1
        before, total = (np.concatenate([x[end:end + 1], x[:-1]]) for x in (count, followed))
        overall = (np.maximum(count - left_out, 0) + 0.5) / (self.n_tokens - left_out + 0.5 * (self.n_distinct + 1))
        after = np.maximum(together - left_out, 0) / np.maximum(total - left_out, 1)
        return overall, after, level(before - left_out), count

    def probabilities(self, found: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For each token: its probability after the token before, its overall share, its count."""
        overall, after, levels, count = self.shares(found, lengths)
        weight = np.array(self.weights)[levels]
        return weight * after + (1 - weight) * overall, overall, count


def level(counts: np.ndarray) -> np.ndarray:
    """0 for tokens never seen, else one more than log2 of the count, rounded down."""
    return np.where(counts > 0, np.log2(np.maximum(counts, 1)).astype(np.int64) + 1, 0)


@lru_cache(maxsize=1)
def _kept(model: tuple[str, ...]) -> dict[tuple[str, int], list[np.ndarray]]:
    """The shards that a worker process keeps in memory, all of the model it used last."""
    return {}


def _looked_up(keys: np.ndarray, shards: int, answer: Callable[[int, np.ndarray], tuple[np.ndarray, ...]], *kinds: type) -> tuple[np.ndarray, ...]:
    """What ``answer`` gives for each key; it is asked once for each shard, with the shard's different keys in order."""
    order = np.argsort(keys)
    keys = keys[order]
    found = tuple(np.zeros(len(keys), kind) for kind in kinds)
    for shard, own in enumerate(_cut(keys, shards)):
        if own.start < own.stop:
            starts = np.flatnonzero(np.diff(keys[own], prepend=~keys[own.start]))
            times = np.diff(starts, append=own.stop - own.start)
            for all_, some in zip(found, answer(shard, keys[own][starts])):
                all_[order[own]] = np.repeat(some, times)
    return found


def _by_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, Iterator[tuple[int, Iterator[tuple]]]]]:
    """The rows (shard, kind, ...), which come sorted, by shard and in it by kind."""
    rows = (row for batch in batches for part in small_batches([batch], 16) for row in zip(*(c.to_pylist() for c in part.columns)))
    for shard, own in groupby(rows, itemgetter(0)):
        yield shard, groupby(own, itemgetter(1))


def train(docs: DataFrame) -> CountModel:
    """The model of all texts of ``docs`` (text, ...); a null text is an empty one."""
    spark = docs.sparkSession
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shards = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")), size // SHARD_TEXT)
    first_probes = max(16, size.bit_length())  # a wrong yes is rarer than one in as many pairs as the text has bytes

    def counted(found: np.ndarray, kind: int) -> pa.RecordBatch:
        keys = found if kind == SINGLE else pairs(found)
        order, starts = _distinct(keys)
        counts = np.diff(starts, append=len(keys)).astype(np.uint32)
        first = order[starts]
        del order, starts  # as large as the block
        keys, before = keys[first], found[:0] if kind == SINGLE else preceding(found)[first]
        cut = _cut(keys, shards)
        return pa.record_batch(
            [pa.array(range(shards), pa.int32()), pa.array([kind] * shards, pa.int32()),
             *(pa.array([x[c].tobytes() for c in cut], pa.binary()) for x in (keys, before, counts))],
            ["shard", "kind", "keys", "before", "counts"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for found, _ in token_blocks((t.as_py() for batch in small_batches(batches) for t in batch.column(0)), 2 * TOKENS):
            yield counted(found, SINGLE)
            yield counted(found, FILTER)

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, kinds in _by_shard(batches):
            for kind, rows in kinds:
                keys, before, counts = (b"".join(x) for x in list(zip(*rows))[2:])
                keys, before, counts = np.frombuffer(keys, np.uint64), np.frombuffer(before, np.uint64), np.frombuffer(counts, np.uint32)
                order, starts = _distinct(keys)
                counts, keys = _sums(counts[order].astype(np.int64), starts), keys[order[starts]]
                if kind == SINGLE:
                    yield _record([shard], SINGLE, [keys], [counts])
                    continue
                packed = make_filter(keys, counts, first_probes)
                yield _record([shard], FILTER, [packed], [counts[:0]])
                answers, before = read_filter(packed, keys, first_probes), before[order[starts]]
                order, starts = _distinct(before)
                sums, before = _sums(answers[order], starts), before[order[starts]]
                cut = _cut(before, shards)
                yield _record(range(shards), FOLLOWED, [before[c] for c in cut], [sums[c] for c in cut])

    def complete(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, kinds in _by_shard(batches):
            (_, single), *more = ((kind, list(rows)) for kind, rows in kinds)
            keys, counts = np.frombuffer(single[0][2], np.uint64), np.frombuffer(single[0][3], np.int64)
            sums = np.zeros(len(keys))
            for _, _, before, own in (row for _, rows in more for row in rows):
                sums[np.searchsorted(keys, np.frombuffer(before, np.uint64))] += np.frombuffer(own, np.float64)
            yield pa.record_batch([pa.array([x]) for x in (shard, int(counts.sum()), len(keys), keys.tobytes(), counts.tobytes(), sums.tobytes())],
                                  ["shard", "n_tokens", "n_distinct", "keys", "counts", "sums"])

    def sharded(rows: DataFrame) -> DataFrame:
        return rows.repartitionById(shards, F.col("shard").cast("int")).sortWithinPartitions("shard", "kind")

    folder = run_dir(spark, "count-model")
    schema = "shard long, keys binary, counts binary, kind int"
    counted = docs.select(utf8("text").alias("text")).mapInArrow(count, "shard int, kind int, keys binary, before binary, counts binary")
    (sharded(counted).mapInArrow(gather, schema)
     .write.option("compression", "none").partitionBy("kind").parquet(f"{folder}/gathered"))
    gathered = spark.read.schema(schema).parquet(f"{folder}/gathered")
    schema = "shard long, n_tokens long, n_distinct long, keys binary, counts binary, sums binary"
    (sharded(gathered.where(F.col("kind") != FILTER).select("shard", "kind", "keys", "counts")).mapInArrow(complete, schema)
     .write.option("compression", "none").parquet(f"{folder}/tokens"))

    found = ["shard", F.length("keys").alias("size"), F.substring_index(F.input_file_name(), "/", -1).alias("file")]
    singles = spark.read.schema(schema).parquet(f"{folder}/tokens").select(*found, "n_tokens", "n_distinct").collect()
    filters = gathered.where(F.col("kind") == FILTER).select(*found).collect()
    paths = [{r.shard: f"{part}/{r.file}" for r in rows} for part, rows in ((f"{folder}/tokens", singles), (f"{folder}/gathered/kind={FILTER}", filters))]
    return CountModel(*(tuple(own.get(k, "") for k in range(shards)) for own in paths),
                      3 * max((r.size for r in singles), default=0) + max((r.size for r in filters), default=0), first_probes,
                      sum(r.n_tokens for r in singles), sum(r.n_distinct for r in singles))


def _record(shards: Iterable[int], kind: int, keys: list[np.ndarray], counts: list[np.ndarray]) -> pa.RecordBatch:
    return pa.record_batch([pa.array(shards, pa.int64()), *(pa.array([x.tobytes() for x in own], pa.binary()) for own in (keys, counts)),
                            pa.array([kind] * len(keys), pa.int32())], ["shard", "keys", "counts", "kind"])


def fit_weights(model: CountModel, docs: DataFrame) -> CountModel:
    """The model with the mixing weights that predict the texts of ``docs``, its training texts, best."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((LEVELS, len(WEIGHTS)))
        for found, lengths in token_blocks(t.as_py() for batch in small_batches(batches) for t in batch.column(0)):
            overall, after, levels, _ = model.shares(found, lengths, left_out=1)
            for i, w in enumerate(WEIGHTS):
                total[:, i] += np.bincount(levels, np.log(w * after + (1 - w) * overall), LEVELS)
        yield pa.record_batch([pa.array(np.repeat(np.arange(LEVELS), len(WEIGHTS))), pa.array(np.tile(np.arange(len(WEIGHTS)), LEVELS)),
                               pa.array(total.ravel())], ["level", "weight", "fit"])

    fits = (docs.select(utf8("text").alias("text")).mapInArrow(run, "level long, weight long, fit double")
            .groupBy("level", "weight").agg(F.sum("fit").alias("fit"))
            .groupBy("level").agg(F.max_by("weight", "fit").alias("weight")).collect())
    best = {r.level: WEIGHTS[r.weight] for r in fits}
    return replace(model, weights=(0.0, *(best.get(k, WEIGHTS[0]) for k in range(1, LEVELS))))


def score(model: CountModel, docs: DataFrame, *keep: Column) -> DataFrame:
    """For each text: ``keep``, then n_tokens, n_known, train_tokens, base_score and score.

    n_known counts tokens that occur in the training texts. The scores are log10
    probabilities of the whole text: base_score by single tokens alone, score by the model.
    A null or empty text is just its end. Repeated rows are scored alike.
    """
    rows = docs.select(*keep, utf8("text").alias("_text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            at = 0
            for found, lengths in token_blocks(t.as_py() for t in batch.column(batch.num_columns - 1)):
                p, overall, count = model.probabilities(found, lengths)
                starts = np.cumsum(lengths) - lengths
                known, base, own = (np.add.reduceat(x, starts) for x in ((count > 0).astype(np.int64), np.log10(overall), np.log10(p)))
                yield pa.record_batch(
                    [*batch.slice(at, len(lengths)).columns[:-1], pa.array(lengths), pa.array(known),
                     pa.array(np.full(len(lengths), model.n_tokens)), pa.array(base), pa.array(own)], names)
                at += len(lengths)

    schema = rows.drop("_text").schema
    for name, kind in (("n_tokens", "long"), ("n_known", "long"), ("train_tokens", "long"), ("base_score", "double"), ("score", "double")):
        schema = schema.add(name, kind)
    names = schema.names
    return rows.mapInArrow(run, schema)


def corpus_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents with a model of those outside one fold of five.

    A document's fold is the CRC-32 of its doc_id as text, modulo five; fold 1 is held
    out. Documents with a null doc_id are scored but not learned from.
    """
    docs = table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % FOLDS == 1
    learned = docs.where(~held_out)
    model = fit_weights(train(learned), learned)
    return score(model, docs, F.col("doc_id").cast("long").alias("doc_id"), held_out.alias("held_out"))
