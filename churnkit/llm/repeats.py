"""Removes passages that also stand elsewhere in the corpus, byte for byte.

A passage counts from a given length on (400 bytes). Whether one does is decided as in
building a suffix array by prefix doubling: positions get a rank by the text that
follows, equal text equal rank; Spark groups positions by rank, those with a rank of their own
drop out, and the rest is ranked again by longer text. Two things keep this small:

- Only some positions take part. From each window of the given length, the one with the
  smallest hash of its next bytes is chosen. Equal windows choose the same place, so they
  meet there. All windows that choose one position are a range.
- Ranks are hashes of the text, so a longer rank needs no look at other positions' ranks.

The rounds are: the text after the position that all windows of a range have in common;
the text of the whole range; and, where ranges are alike only in part, each window alone.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnkit.llm.shared import checkpointed, small_batches, table, utf8
from churnkit.llm.spans import BASE, mix, powers, running_sums

LENGTH = 400
#: Text after the chosen position that lies in every window choosing it, as a share of the window.
COMMON = 0.35
GRAM = 16
#: Windows of a text that are handled at once.
WINDOWS_AT_ONCE = 1 << 20
#: Bits of the filter that tells which ranges to look at window by window. It only spares
#: work: a range let through by chance changes no result.
FILTER_BITS = 1 << 26
#: Different texts around one position that one task compares.
KINDS = 5_000


def sliding_least(values: np.ndarray, width: int, n: int) -> np.ndarray:
    """The least of ``width`` values from each of the first ``n`` places on."""
    rows = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max, dtype=np.uint64)
    rows[:len(values)] = values
    rows = rows.reshape(-1, width)
    to_left = np.minimum.accumulate(rows, axis=1).ravel()
    to_right = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(to_right[:n], to_left[width - 1:width - 1 + n])


def ranges(text: bytes, length: int = LENGTH) -> Iterator[tuple[np.ndarray, ...]]:
    """For parts of the text: first window of each range, number of its windows, common and whole hash, and hashes of all windows.

    A window is named by where it starts. The last item is a function of the range's number.
    """
    common = max(GRAM, int(length * COMMON))
    width = length - common + 1
    place = np.uint64((1 << 22) - 1)
    for begin in range(0, len(text) - length + 1, WINDOWS_AT_ONCE):
        data = np.frombuffer(text[begin:begin + WINDOWS_AT_ONCE + length - 1], dtype=np.uint8)
        n = len(data) - length + 1
        sums, scale = running_sums(data), powers(BASE, len(data) + 1)
        stretch = lambda a, b: mix((sums[b] - sums[a]) * scale[a])
        grams = (sums[GRAM:] - sums[:-GRAM]) * scale[:len(sums) - GRAM]
        grams = (grams ^ (grams >> np.uint64(31))) * np.uint64(0x9FB21C651E98DF25)
        chosen = (sliding_least((grams & ~place) | np.arange(len(grams), dtype=np.uint64), width, n) & place).astype(np.int64)
        first = np.flatnonzero(np.diff(chosen, prepend=-1))
        last = np.append(first[1:], n) - 1
        at = chosen[first]
        windows = lambda k, first=first, last=last, sums=sums, scale=scale: mix(
            (sums[first[k] + length:last[k] + length + 1] - sums[first[k]:last[k] + 1]) * scale[first[k]:last[k] + 1])
        yield first + begin, last - first + 1, stretch(at, at + common), stretch(first, last + length), windows


def text_key() -> Column:
    """Names a document by its id and text."""
    return F.xxhash64(F.lit("doc"), "doc_id", "text")


def _ranges_of(docs: DataFrame, length: int) -> DataFrame:
    """(common, whole, doc, first, n) for every range of every text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            rows = []
            for doc, text in zip(batch.column(0).to_numpy(), batch.column(1)):
                for first, n, common, whole, _ in ranges(text.as_py() or b"", length):
                    rows.append((common.view(np.int64), whole.view(np.int64), np.full(len(first), doc), first, n))
            if rows:
                yield pa.record_batch([pa.array(np.concatenate(c)) for c in zip(*rows)], ["common", "whole", "doc", "first", "n"])

    return (docs.select(text_key().alias("doc"), utf8("text").alias("text"))
            .mapInArrow(run, "common long, whole long, doc long, first long, n long"))


def _bits(key: np.ndarray) -> list[np.ndarray]:
    return [(mix(key + np.uint64(k)) % np.uint64(FILTER_BITS)).astype(np.int64) for k in range(3)]


def _filter(chosen: DataFrame) -> np.ndarray:
    """A Bloom filter over (doc, first); at most FILTER_BITS bits reach the driver."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            key = batch.column(0).to_numpy().view(np.uint64) + batch.column(1).to_numpy().view(np.uint64)
            yield pa.record_batch([pa.array(np.concatenate(_bits(key)))], ["bit"])

    words = (chosen.select("doc", "first").mapInArrow(run, "bit long")
             .groupBy(F.shiftright("bit", 6).alias("word")).agg(F.bit_or(F.expr("shiftleft(1L, cast(bit & 63 as int))")).alias("bits")).toArrow())
    found = np.zeros(FILTER_BITS // 64, dtype=np.int64)
    found[words["word"].to_numpy()] = words["bits"].to_numpy()
    return found.view(np.uint8)


def _single_windows(docs: DataFrame, chosen: DataFrame, kinds: DataFrame, length: int) -> DataFrame:
    """(doc, first, n): runs of windows found more than once, from the ranges in ``chosen``.

    Windows can only equal others at the same common text, so they are dealt out by it,
    and by their hash too where very many texts share it.
    """
    spark = docs.sparkSession
    # A common text is on this list for every KINDS different ranges at most.
    busy = {r.common: -(-r.kinds // KINDS) for r in kinds.where(F.col("kinds") > KINDS).collect()}
    sent = spark.sparkContext.broadcast((_filter(chosen), busy))

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits, busy = sent.value
        for batch in small_batches(batches):
            rows = []
            for doc, text in zip(batch.column(0).to_numpy(), batch.column(1)):
                for first, _, common, _, hashes in ranges(text.as_py() or b"", length):
                    key = np.uint64(int(doc) % (1 << 64)) + first.view(np.uint64)
                    let = np.logical_and.reduce([bits[b >> 3] >> (b & 7).astype(np.uint8) & 1 == 1 for b in _bits(key)])
                    for k in np.flatnonzero(let):
                        own, shared = hashes(k), int(common[k].view(np.int64))
                        parts = busy.get(shared, 1)
                        for part in range(parts):
                            picks = np.flatnonzero(own % np.uint64(parts) == part) if parts > 1 else np.zeros(0, dtype=np.int64)
                            if parts == 1 or len(picks):
                                rows.append((shared, part, int(doc), int(first[k]), picks.astype(np.int32).tobytes(),
                                             (own[picks] if parts > 1 else own).tobytes()))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table_ = pa.Table.from_batches(batches, schema) if (batches := list(batches)) else None
        if table_ is None or not table_.num_rows:
            return
        own = [np.frombuffer(h, np.uint64) for h in table_["hashes"].to_pylist()]
        _, back, counts = np.unique(np.concatenate(own), return_inverse=True, return_counts=True)
        again, at, rows = counts[back] > 1, 0, []
        for doc, first, picks, hashes in zip(table_["doc"].to_pylist(), table_["first"].to_pylist(), table_["picks"].to_pylist(), own):
            found = np.flatnonzero(again[at:at + len(hashes)])
            at += len(hashes)
            if len(found):
                found = np.frombuffer(picks, np.int32)[found] if picks else found
                starts = np.flatnonzero(np.diff(found, prepend=-2) > 1)
                ends = np.append(starts[1:], len(found)) - 1
                rows += [(doc, first + int(found[a]), int(found[b] - found[a]) + 1) for a, b in zip(starts, ends)]
        for k in range(0, len(rows), 10_000):
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows[k:k + 10_000])], ["doc", "first", "n"])

    names = ["common", "part", "doc", "first", "picks", "hashes"]
    types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.binary()]
    schema = pa.schema(list(zip(names, types)))
    return (docs.select(text_key().alias("doc"), utf8("text").alias("text"))
            .mapInArrow(windows, "common long, part int, doc long, first long, picks binary, hashes binary")
            .repartition("common", "part").mapInArrow(compare, "doc long, first long, n long"))


def repeated_windows(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """(doc, first, n): runs of windows of ``length`` bytes whose text starts more than once in the corpus; doc as by ``text_key``."""
    all_ranges = _ranges_of(docs, length)
    again = all_ranges.groupBy("common").agg(F.count("*").alias("found")).where("found > 1").select("common")
    alike = checkpointed(all_ranges.join(again, "common", "left_semi"))
    by_text = checkpointed(alike.groupBy("common", "whole").agg(F.count("*").alias("copies"), F.min(F.struct("doc", "first")).alias("one")))
    kinds = checkpointed(by_text.groupBy("common").agg(F.count("*").alias("kinds")).where("kinds > 1"))
    # One range of each text is enough to compare it with others.
    chosen = by_text.join(kinds, "common", "left_semi").select("one.doc", "one.first")
    entire = alike.join(by_text.where("copies > 1").select("common", "whole"), ["common", "whole"], "left_semi")
    return entire.select("doc", "first", "n").union(_single_windows(docs, chosen, kinds, length))


def _joined(runs: list, length: int) -> list[tuple[int, int]]:
    """Runs of windows as stretches of bytes [start, end) that don't touch."""
    found: list[tuple[int, int]] = []
    for first, n in sorted(runs or ()):
        end = first + n - 1 + length
        if found and first <= found[-1][1]:
            found[-1] = (found[-1][0], max(end, found[-1][1]))
        else:
            found.append((first, end))
    return found


def _with_spans(docs: DataFrame, length: int) -> DataFrame:
    runs = repeated_windows(docs, length).groupBy("doc").agg(F.collect_set(F.struct("first", "n")).alias("_runs"))
    return docs.withColumn("_doc", text_key()).join(runs, F.col("_doc") == F.col("doc"), "left").drop("_doc", "doc")


def removed_passages(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept_sha256) for every row of ``docs`` (doc_id, text).

    Every byte inside a stretch of ``length`` bytes that starts elsewhere too goes, in all
    places, also within one document. n_spans counts the stretches removed; kept_sha256 is
    over the bytes left. Null texts are empty. Repeated rows count as repeated texts.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, 1000):
            rows = []
            for text, runs in zip(batch.column(1), batch.column(2)):
                text = text.as_py() or b""
                spans = _joined([(r["first"], r["n"]) for r in runs.as_py() or ()], length)
                rows.append((len(text), sum(b - a for a, b in spans), len(spans), hashlib.sha256(without(text, spans)).hexdigest()))
            if rows:
                yield pa.record_batch([batch.column(0), *map(pa.array, zip(*rows))], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])

    return (_with_spans(docs.select(F.col("doc_id").cast("long"), "text"), length).select("doc_id", utf8("text").alias("text"), "_runs")
            .mapInArrow(run, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string"))


def with_passages_removed(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """The rows of ``docs`` (doc_id, text, ...), their texts without the passages that ``removed_passages`` counts.

    Null texts stay null. A text that is all one repeated passage becomes empty. Where a
    passage begins or ends inside a character, what is left of the character goes too.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, 1000):
            left = [None if t.as_py() is None else
                    without(t.as_py(), _joined([(r["first"], r["n"]) for r in runs.as_py() or ()], length)).decode("utf-8", "ignore")
                    for t, runs in zip(batch.column(1), batch.column(2))]
            yield pa.record_batch([batch.column(0), pa.array(left, pa.string())], ["row", "text"])

    rest = [c for c in docs.columns if c != "text"]
    rows = _with_spans(docs.select("doc_id", "text", F.struct(*rest).alias("_row")), length)
    schema = rows.select(F.col("_row").alias("row"), "text").schema
    return (rows.select("_row", utf8("text").alias("text"), "_runs").mapInArrow(run, schema)
            .select(*[F.col("text") if c == "text" else F.col("row")[c].alias(c) for c in docs.columns]))


def without(text: bytes, spans: list[tuple[int, int]]) -> bytes:
    edges = [0, *(x for span in spans for x in span), len(text)]
    return b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2]))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What repeated passages take from the whole documents table."""
    return removed_passages(table(spark, data_dir, "documents"))
