"""Near-duplicate documents by SimHash fingerprints that differ in few bits."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from churnkit.llm.components import connected_components
from churnkit.llm.shared import checkpointed, small_batches, table, utf8

SHINGLE_WORDS = 3
MAX_BITS = 3
HASH_SEED = 42
#: For an odd distance the fingerprint is cut into so many blocks, left out in turn.
BLOCKS = 3
#: Shingles whose bits are unpacked at once.
SHINGLES_AT_ONCE = 1 << 16


def fingerprint(text: bytes | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """64 bits, each set if it is set in over half of the shingles' hashes.

    Words are lower-cased (A-Z only) and joined by single spaces. A text with fewer
    words than a shingle is one shingle; one without words has fingerprint zero.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    shingles = zip(*(words[i:] for i in range(min(shingle_words, len(words)))))
    digest = xxhash.xxh64_digest
    hashes = b"".join([digest(b" ".join(s), HASH_SEED) for s in shingles])
    by_bit = np.zeros(64, dtype=np.int64)
    for at in range(0, len(hashes), 8 * SHINGLES_AT_ONCE):
        part = np.frombuffer(hashes[at:at + 8 * SHINGLES_AT_ONCE], dtype=np.uint8).reshape(-1, 8)
        by_bit += np.unpackbits(part, axis=1).sum(axis=0, dtype=np.int32)
    return int.from_bytes(np.packbits(2 * by_bit > len(hashes) // 8).tobytes(), "big", signed=True)


def with_fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, text_hash, fingerprint) for every row; the fingerprint is a signed 64-bit integer."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            prints = [fingerprint(t.as_py(), shingle_words) for t in batch.column(2)]
            yield pa.record_batch([batch.column(0), batch.column(1), pa.array(prints, pa.int64())],
                                  ["doc_id", "text_hash", "fingerprint"])

    rows = docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_hash"), utf8("text").alias("text"))
    return rows.mapInArrow(run, "doc_id long, text_hash long, fingerprint long")


def _flips(bits: range | list[int], radius: int) -> list[int]:
    """Signed 64-bit masks with at most ``radius`` of the bits set."""
    masks = (sum(1 << b for b in some) for n in range(radius + 1) for some in combinations(bits, n))
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def linked_fingerprints(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """(node, root): classes of fingerprints joined by steps of at most ``max_bits`` bits.

    ``prints`` has distinct values in column fingerprint. Every fingerprint emits all
    variants within half the distance; two fingerprints that share a variant are close
    enough by construction. A variant has a bounded number of distinct neighbours
    (65 at radius 1), whatever the corpus.

    An odd distance leaves one bit over. For it, one block of the bits is left out in
    turn: a block that holds one of the differing bits leaves an even distance, found
    the same way among the other bits. Only keys at which different classes meet go on,
    and their pairs are verified on the whole fingerprint.
    """
    radius = max_bits // 2
    variants = prints.select("fingerprint", F.explode(F.lit(_flips(range(64), radius))).alias("flip"))
    variants = variants.select("fingerprint", F.col("fingerprint").bitwiseXOR(F.col("flip")).alias("variant"))
    close = (variants.withColumn("least", F.min("fingerprint").over(Window.partitionBy("variant")))
             .where("fingerprint <> least").select(F.col("fingerprint").alias("a"), F.col("least").alias("b")))
    near = connected_components(close)
    if max_bits % 2 == 0:
        return near

    keys = []
    for block in range(BLOCKS):
        left_out = range(64 * block // BLOCKS, 64 * (block + 1) // BLOCKS)
        mask = sum(1 << b for b in range(64) if b not in left_out)
        mask -= (1 << 64) if mask >> 63 else 0
        keys += [(block, mask, flip) for flip in _flips([b for b in range(64) if b not in left_out], radius)]
    keys = F.array(*[F.struct(F.lit(b).alias("block"), F.lit(m).cast("long").alias("mask"), F.lit(f).cast("long").alias("flip"))
                     for b, m, f in keys])
    classes = (prints.join(near, prints.fingerprint == near.node, "left")
               .select("fingerprint", F.coalesce("root", "fingerprint").alias("class")))
    meeting = Window.partitionBy("block", "key")
    mixed = checkpointed(
        classes.select("fingerprint", "class", F.explode(keys).alias("k"))
        .select("fingerprint", "class", "k.block",
                F.col("fingerprint").bitwiseAND(F.col("k.mask")).bitwiseXOR(F.col("k.flip")).alias("key"))
        .withColumn("first", F.min("class").over(meeting)).withColumn("last", F.max("class").over(meeting))
        .where("first <> last").select("block", "key", "class", "fingerprint"))
    other = mixed.select("block", "key", F.col("class").alias("class_b"), F.col("fingerprint").alias("print_b"))
    across = (mixed.join(other, ["block", "key"])
              .where(F.col("class") < F.col("class_b"))
              .where(F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("print_b"))) <= max_bits)
              .select(F.col("class").alias("a"), F.col("class_b").alias("b")))
    return connected_components(near.select(F.col("node").alias("a"), F.col("root").alias("b")).union(across))


def _grouped(docs: DataFrame, shingle_words: int, max_bits: int) -> DataFrame:
    """The rows of ``with_fingerprints`` with root, a fingerprint that names the row's group."""
    rows = checkpointed(with_fingerprints(docs, shingle_words))
    linked = linked_fingerprints(checkpointed(rows.select("fingerprint").distinct()), max_bits)
    return (rows.join(linked, rows.fingerprint == linked.node, "left")
            .select(*rows.columns, F.coalesce("root", "fingerprint").alias("root")))


def near_duplicate_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every row of ``docs`` (doc_id, text, ...).

    component_id is the smallest doc_id reachable over fingerprints at most
    ``max_bits`` apart, the row's own included. Null, empty and blank texts share
    fingerprint zero and link like others. Rows with a null doc_id take part in links;
    a group of only such rows has a null component_id. Repeated rows stay repeated.
    Other columns are ignored. fingerprint is text of 16 lower-case hex digits.
    """
    grouped = checkpointed(_grouped(docs, shingle_words, max_bits))
    ids = grouped.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    return (grouped.join(ids, "root")
            .select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"))


def one_of_each_group(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """The documents without their near duplicates: of each group, the row with the smallest doc_id.

    Keeps all columns. A row with a null doc_id stays only if its group has no other.
    Of rows with equal doc_id and text one stays.
    """
    same = _grouped(docs, shingle_words, max_bits).groupBy("root", "doc_id", "text_hash").agg(F.count("*").alias("copies"))
    stay = (same.groupBy("root")
            .agg(F.min(F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "text_hash", "copies")).alias("row"))
            .select(F.col("row.doc_id").alias("_id"), F.col("row.text_hash").alias("_hash"), F.col("row.copies").alias("_copies")))
    # Whole rows in one column, so that no name of theirs can clash.
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").cast("long").alias("id"), F.xxhash64("text").alias("hash"))
    found = rows.join(checkpointed(stay), F.col("id").eqNullSafe(F.col("_id")) & (F.col("hash") == F.col("_hash")))
    once = found.where("_copies > 1").dropDuplicates(["_id", "_hash"])
    return found.where("_copies = 1").union(once).select("row.*")


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of the whole documents table."""
    return near_duplicate_groups(table(spark, data_dir, "documents"))
