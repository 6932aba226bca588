"""Packing documents into training batches with little padding.

Documents go into buckets by length and are padded to their bucket's longest one. The
bucket boundaries are those with the least padding in total, found by dynamic programming
over the lengths of all documents. Inside a bucket, each batch takes as many documents
as the token budget allows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from churnkit.llm.shared import checkpointed, small_batches, table, utf8
from churnkit.llm.token_files import vocabulary_path, word_tokenizer

BUCKETS = 16
BATCH_TOKENS = 65_536
#: Lengths from 2 * FINE on are told apart to one part in FINE, which bounds how many there are.
FINE = 256


def with_lengths(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """(doc_id, n_tokens): the length of every text in tokens, with one end token."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = word_tokenizer(tokenizer_path)
        for batch in small_batches(batches, 500):
            encoded = tokenizer.encode([t or b"" for t in batch.column(1).to_pylist()])
            n = [len(ids) // tokenizer.dtype.itemsize + 1 for ids in encoded]
            yield pa.record_batch([batch.column(0), pa.array(n, pa.int64())], ["doc_id", "n_tokens"])

    rows = docs.select(F.col("doc_id").cast("long"), utf8("text").alias("text"))
    return rows.mapInArrow(run, "doc_id long, n_tokens long")


def best_boundaries(lengths: np.ndarray, counts: np.ndarray, totals: np.ndarray, buckets: int) -> list[int]:
    """The lengths at which at most ``buckets`` buckets end so that padding is least.

    ``lengths`` ascend; ``counts`` documents, of ``totals`` tokens together, are at most
    that long and longer than the length before.
    """
    n = len(lengths)
    before = np.concatenate([[0], np.cumsum(counts)])
    tokens = np.concatenate([[0], np.cumsum(totals)])
    cost = np.full(n + 1, np.inf)
    cost[0] = 0
    cuts = []
    for _ in range(min(buckets, n)):
        after, cut = np.full(n + 1, np.inf), np.zeros(n + 1, dtype=np.int64)
        for end in range(1, n + 1):
            padding = cost[:end] + lengths[end - 1] * (before[end] - before[:end]) - (tokens[end] - tokens[:end])
            cut[end] = np.argmin(padding)
            after[end] = padding[cut[end]]
        cost = after
        cuts.append(cut)
    ends, at = [], n
    for cut in reversed(cuts):
        ends.append(int(lengths[at - 1]))
        at = cut[at]
    return ends[::-1]


def packed(lengths: DataFrame, buckets: int = BUCKETS, batch_tokens: int = BATCH_TOKENS) -> DataFrame:
    """Every row of ``lengths`` (doc_id, n_tokens) with its place in a batch.

    - bucket, padded_tokens: number of the bucket from 0, and the length its documents
      are padded to;
    - batch, position: number of the batch within the bucket, and the place in it.

    A batch holds at most ``batch_tokens`` tokens with padding; a longer document is a
    batch by itself. Only a bucket's last batch is not full. Repeated and null doc_ids
    are rows like any other; an empty table gives an empty one.
    """
    rows = checkpointed(lengths.select("doc_id", "n_tokens"))
    step = F.pow(F.lit(2.0), F.greatest(F.floor(F.log2("n_tokens")) - int(np.log2(FINE)), F.lit(0)))
    histogram = (rows.groupBy(F.ceil(F.col("n_tokens") / step) * step)
                 .agg(F.max("n_tokens").alias("length"), F.count("*").alias("n"), F.sum("n_tokens").alias("total"))
                 .orderBy("length").toPandas())
    ends = best_boundaries(*(histogram[c].to_numpy() for c in ("length", "n", "total")), buckets) or [1]
    bucket = sum((F.when(F.col("n_tokens") > end, 1).otherwise(0) for end in ends[:-1]), F.lit(0))
    # Rows are numbered inside each input partition; the numbers go on from one to the next.
    rows = (rows.withColumn("row", F.monotonically_increasing_id()).withColumn("part", F.shiftright("row", 33))
            .withColumn("bucket", bucket)
            .withColumn("padded_tokens", F.element_at(F.lit(ends), F.col("bucket") + 1).cast("long")))
    earlier = Window.partitionBy("bucket").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (rows.groupBy("bucket", "part").agg(F.count("*").alias("n"))
              .select("bucket", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("start")))
    number = F.col("start") + F.row_number().over(Window.partitionBy("bucket", "part").orderBy("row")) - 1
    size = F.greatest(F.floor(F.lit(batch_tokens) / F.col("padded_tokens")), F.lit(1))
    return (rows.join(starts, ["bucket", "part"]).withColumn("number", number)
            .select("doc_id", "n_tokens", "bucket", "padded_tokens", F.floor(F.col("number") / size).alias("batch"),
                    (F.col("number") % size).alias("position")))


def packed_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Batches of the whole documents table."""
    return packed(with_lengths(table(spark, data_dir, "documents"), vocabulary_path(tokenizer_dir)))
