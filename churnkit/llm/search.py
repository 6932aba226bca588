"""Ranked lexical search: the documents whose terms fit a query best.

Documents are scored in blocks, side by side on all executors, each block by its own
small index of the terms that queries use. For a query the terms are taken rarest
first. Each adds to a running score (an accumulator) of every document that holds it.
Once all terms left together cannot lift a new document to the k-th best score so far,
no new accumulators start; those that exist are still completed exactly. The best k of
every task meet at the end.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from churnkit.llm.shared import small_batches, table, utf8

TOP = 20
#: Documents scored together.
DOCUMENTS_AT_ONCE = 1 << 14
#: Bytes of query text that one pass over the documents answers; more queries take more passes.
QUERY_BYTES = 4 << 20
#: Term numbers start at 1; these rows of the counts are about all documents.
WITH_TERMS, ALL_TERMS = -1, -2
NO_ID = np.iinfo(np.int64).max

# Terms are runs of ASCII letters and digits and of all non-ASCII characters; only A-Z are lowered.
_FOLD = bytes(c if c >= 0x80 or chr(c).isalnum() else 0x20 for c in bytes(range(256)).lower())


def terms(text: bytes | None) -> list[bytes]:
    """The terms of a UTF-8 text in order, repeats included."""
    return (text or b"").translate(_FOLD).split()


def _postings(texts: pa.Array, numbers: dict[bytes, int]) -> tuple[np.ndarray, ...]:
    """Terms of each text, and (text, term number, occurrences) for the terms in ``numbers``, by text."""
    sizes, found, hits = [], [], []
    for text in texts:
        words = terms(text.as_py())
        known = list(filter(None, map(numbers.get, words)))
        sizes.append(len(words))
        hits.append(len(known))
        found.append(np.array(known, dtype=np.int64))
    width = len(numbers) + 1
    keys, times = np.unique(np.repeat(np.arange(len(hits)), hits) * width + np.concatenate(found or [np.zeros(0, np.int64)]), return_counts=True)
    return np.array(sizes, dtype=np.int64), keys // width, keys % width, times


def _counts(docs: DataFrame, numbers: dict[bytes, int]) -> dict[int, int]:
    """Documents that hold each numbered term, documents with any term, and all their terms; one row a term reaches the driver."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, with_terms, all_terms = np.zeros(len(numbers) + 1, dtype=np.int64), 0, 0
        for batch in small_batches(batches):
            sizes, _, term, _ = _postings(batch.column(0), numbers)
            held += np.bincount(term, minlength=len(held))
            with_terms += int((sizes > 0).sum())
            all_terms += int(sizes.sum())
        seen = np.flatnonzero(held)
        yield pa.record_batch([pa.array([WITH_TERMS, ALL_TERMS, *seen], pa.int64()), pa.array([with_terms, all_terms, *held[seen]], pa.int64())],
                              ["term", "n"])

    return dict(docs.select(utf8("text")).mapInArrow(run, "term long, n long").groupBy("term").agg(F.sum("n")).collect())


class _Block:
    """An index of some documents: what each term adds to each document's score."""

    def __init__(self, ids: np.ndarray, sizes: np.ndarray, doc: np.ndarray, term: np.ndarray, times: np.ndarray, weights: np.ndarray, counts: dict):
        length = 100 - 25 + 25 * sizes * counts[WITH_TERMS] // max(counts[ALL_TERMS], 1)
        order = np.argsort(term, kind="stable")
        self.ids, self.doc, term, times = ids, doc[order], term[order], times[order]
        self.gain = weights[term] * (1_000_000_000 * times // (1000 * times + 12 * length[self.doc]))
        self.start = np.searchsorted(term, np.arange(len(weights) + 1))
        held = np.flatnonzero(np.diff(self.start))
        self.most = np.zeros(len(weights), dtype=np.int64)
        self.most[held] = np.maximum.reduceat(self.gain, self.start[held]) if len(held) else 0

    def best(self, query: list[tuple[int, int]], k: int, to_beat: int) -> tuple[np.ndarray, np.ndarray]:
        """(scores, ids) of documents among which are the query's best k that score ``to_beat`` or more.

        ``query`` has (term, repeats), rarest term first.
        """
        score = np.zeros(len(self.ids), dtype=np.int64)
        left = sum(self.most[term] * repeats for term, repeats in query)
        growing = True
        for term, repeats in query:
            own = slice(self.start[term], self.start[term + 1])
            doc, gain = self.doc[own], self.gain[own] * repeats
            if not growing:
                begun = score[doc] > 0
                doc, gain = doc[begun], gain[begun]
            score[doc] += gain
            left -= self.most[term] * repeats
            if growing:
                if left >= to_beat and np.count_nonzero(score > left) >= k:
                    to_beat = left + 1
                growing = left >= to_beat
        found = np.flatnonzero(score >= max(to_beat, 1))
        return score[found], self.ids[found]


def _leading(scores: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    first = np.lexsort((ids, -scores))[:k]
    return scores[first], ids[first]


def _search(docs: DataFrame, queries: list[Counter], k: int) -> DataFrame:
    """(query, doc_id, score): the best k documents of each task for each query, by its place in ``queries``."""
    numbers = {term: n for n, term in enumerate(sorted(set().union(*queries)), 1)}
    counts = _counts(docs, numbers)
    weights = np.zeros(len(numbers) + 1, dtype=np.int64)
    for term, held in counts.items():
        if term > 0:
            weights[term] = math.floor(1000 * math.log((2 * counts[WITH_TERMS] + 2) / (2 * held + 1)))
    rarest_first = [sorted(((numbers[t], n) for t, n in query.items() if numbers[t] in counts), key=lambda x: (counts[x[0]], x[0]))
                    for query in queries]
    sent = docs.sparkSession.sparkContext.broadcast((numbers, counts, weights, rarest_first))

    def blocks(batches: Iterator[pa.RecordBatch], numbers: dict, counts: dict, weights: np.ndarray) -> Iterator[_Block]:
        waiting, n = [], 0
        for batch in small_batches(batches):
            sizes, doc, term, times = _postings(batch.column(1), numbers)
            waiting.append((batch.column(0).fill_null(NO_ID).to_numpy(), sizes, doc + n, term, times))
            n += len(sizes)
            if n >= DOCUMENTS_AT_ONCE:
                yield _Block(*map(np.concatenate, zip(*waiting)), weights, counts)
                waiting, n = [], 0
        if waiting:
            yield _Block(*map(np.concatenate, zip(*waiting)), weights, counts)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers, counts, weights, queries = sent.value
        none = np.zeros(0, dtype=np.int64)
        best = [(none, none)] * len(queries)
        for block in blocks(batches, numbers, counts, weights):
            for q, query in enumerate(queries):
                scores, ids = best[q]
                more, at = block.best(query, k, int(scores[-1]) if len(scores) == k else 1)
                if len(more):
                    best[q] = _leading(np.concatenate([scores, more]), np.concatenate([ids, at]), k)
        for q, (scores, ids) in enumerate(best):
            if len(scores):
                yield pa.record_batch([pa.array(np.full(len(ids), q)), pa.array(ids, mask=ids == NO_ID), pa.array(scores)], ["query", "doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), utf8("text")).mapInArrow(run, "query long, doc_id long, score long")


def ranked_documents(docs: DataFrame, items: DataFrame, k: int = TOP) -> DataFrame:
    """(item_id, rank, doc_id, score): the ``k`` best of ``docs`` (doc_id, text) for each of ``items`` (item_id, text).

    Only documents that score above 0 are listed; equal scores go by doc_id, a null one
    last. The rarer a term is among all documents, the more it counts; further occurrences count less
    and less, and long documents are marked down a little. Equal rows of ``items`` are one
    query, rows with one id and different texts are ranked separately. Null and empty
    texts have no terms. Repeated documents are ranked side by side. Other columns are
    ignored; without documents or terms there are no rows.
    """
    spark = docs.sparkSession
    asked = items.select("item_id", utf8("text").alias("text")).where("length(text) > 0").distinct()
    passes = -(-(asked.agg(F.sum(F.length("text"))).first()[0] or 0) // QUERY_BYTES)
    found = spark.createDataFrame([], asked.select("item_id", F.lit(0).alias("rank"), F.lit(0).cast("long").alias("doc_id"),
                                                   F.lit(0).cast("long").alias("score")).schema)
    for part in range(passes):
        rows = asked.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == part).collect()
        best = _search(docs, [Counter(terms(bytes(r.text))) for r in rows], k)
        place = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id")))
        names = spark.createDataFrame([(q, r.item_id) for q, r in enumerate(rows)], f"query long, item_id {asked.schema['item_id'].dataType.simpleString()}")
        found = found.union(best.withColumn("rank", place).where(F.col("rank") <= k).join(names, "query").select("item_id", "rank", "doc_id", "score"))
    return found


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents closest to each benchmark item, out of the whole documents table."""
    return ranked_documents(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
