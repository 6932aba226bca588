"""Token ids of a corpus as flat binary files with 64-bit document offsets.

A token folder holds, for each shard k, in ascending doc_id order over all shards:

- ``ids-k.bin``: token ids, little-endian unsigned 16 bits (32 for large vocabularies);
- ``offsets-k.bin``: for each document the number of ids before it in the whole
  corpus, then the number before the next shard; little-endian 64 bits;
- ``documents-k.bin``: the documents' ids, little-endian 64 bits, null as -2**63.

All are plain arrays that a reader can map into memory.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnkit.llm.shared import arrow_files, small_batches, table, utf8
from churnkit.session import run_dir

END_ID = 1
NULL_ID = -(1 << 63)
VOCABULARY = "word_bpe_49k.json"
#: Words whose ids a worker keeps before it starts anew.
KNOWN_WORDS = 1_000_000
#: New words that are encoded together.
WORDS_AT_ONCE = 20_000


def vocabulary_path(folder: str | None = None) -> str:
    """Path of the default vocabulary, in TOKENIZER_DIR unless a folder is given."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY)


class WordTokenizer:
    """Encodes texts word by word, which this needs: no token of the vocabulary spans white space.

    Words not met before are encoded many at once, with a lone NUL character between
    them, for which the vocabulary must have one id. Ids come out as little-endian bytes.
    Strings of special tokens in a text are ordinary text.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.encode_special_tokens = True
        self.dtype = np.dtype("<u2" if self._tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self._known: dict[bytes, bytes] = {}
        self._between, = self._ids(b"\0")

    def _ids(self, text: bytes) -> np.ndarray:
        found, = self._tokenizer.encode_batch_fast([text.decode("utf-8", "replace")], add_special_tokens=False)
        return np.array(found.ids, dtype=self.dtype)

    def _learn(self, words: list[bytes]) -> None:
        ids = self._ids(b" \0 ".join([*words, b""]))
        ends = np.flatnonzero(ids == self._between) * ids.itemsize
        ids = ids.tobytes()
        self._known.update(zip(words, [ids[a:b] for a, b in zip([0, *(ends + self.dtype.itemsize).tolist()], ends.tolist())]))

    def encode(self, texts: list[bytes]) -> Iterator[bytes]:
        """The ids of each text, without an end id."""
        split = [t.split() for t in texts]
        if len(self._known) > KNOWN_WORDS:
            self._known.clear()
        new = list(set().union(*split).difference(self._known))
        with_nul = [w for w in new if b"\0" in w]
        if with_nul:
            self._known.update((w, self._ids(w).tobytes()) for w in with_nul)
            new = [w for w in new if b"\0" not in w]
        for start in range(0, len(new), WORDS_AT_ONCE):
            self._learn(new[start:start + WORDS_AT_ONCE])
        for words in split:
            yield b"".join(map(self._known.__getitem__, words))


@cache
def word_tokenizer(path: str) -> WordTokenizer:
    """One tokenizer for each worker process; the words it knows serve later tasks too."""
    return WordTokenizer(path)


def _array(files: fs.FileSystem, path: str, dtype: str | np.dtype) -> np.ndarray:
    """The file as an array, mapped into memory where the file system is a mounted one."""
    if isinstance(files, fs.LocalFileSystem):
        return np.memmap(path, dtype=dtype, mode="r") if os.path.getsize(path) else np.zeros(0, dtype)
    return np.frombuffer(files.open_input_file(path).read(), dtype=dtype)


def write_token_files(docs: DataFrame, folder: str, tokenizer_path: str, end_id: int = END_ID,
                      shards: int | None = None) -> int:
    """Encode every text of ``docs`` (doc_id, text) into ``folder``; returns the number of shards.

    Documents are dealt out by ranges of doc_id and written as they are encoded, so no
    task holds a shard in memory. A task writes under a name of its own and renames at
    its end; one that is run again after a lost executor replaces what it wrote. Only
    one row of counts for each shard reaches the driver; their prefix sums are where
    each shard's offsets start. Null doc_ids come first; equal ones are ordered by
    text. A null text is an empty one and holds just the end id.
    """
    spark = docs.sparkSession
    shards = shards or max(int(spark.conf.get("spark.sql.shuffle.partitions")), 1)
    rows = (docs.select(F.col("doc_id").cast("long"), utf8("text").alias("text"))
            .repartitionByRange(shards, "doc_id").sortWithinPartitions("doc_id", "text"))
    files, root = arrow_files(folder)
    files.create_dir(root)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = word_tokenizer(tokenizer_path)
        end = np.array([end_id], dtype=tokenizer.dtype).tobytes()
        context = TaskContext.get()
        shard = context.partitionId()
        files, root = arrow_files(folder)
        own = {k: f"{root}/.{k}-{shard:05d}-{context.taskAttemptId()}" for k in ("ids", "lengths", "documents")}
        n_ids = 0
        with (files.open_output_stream(own["ids"]) as ids, files.open_output_stream(own["lengths"]) as lengths,
              files.open_output_stream(own["documents"]) as documents):
            for batch in small_batches(batches, 500):
                encoded = [x + end for x in tokenizer.encode([t or b"" for t in batch.column(1).to_pylist()])]
                counts = np.array([len(x) for x in encoded], dtype="<i8") // tokenizer.dtype.itemsize
                ids.write(b"".join(encoded))
                lengths.write(counts.tobytes())
                documents.write(batch.column(0).fill_null(NULL_ID).to_numpy().astype("<i8").tobytes())
                n_ids += int(counts.sum())
        for kind, path in own.items():
            files.move(path, f"{root}/{kind}-{shard:05d}.bin")
        yield pa.record_batch([pa.array([shard], pa.int32()), pa.array([n_ids], pa.int64())], ["shard", "n_ids"])

    counts = {r.shard: r.n_ids for r in rows.mapInArrow(write, "shard int, n_ids long").collect()}
    bases = [0, *accumulate(counts.get(k, 0) for k in range(shards))]

    def offsets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = arrow_files(folder)
        for batch in batches:
            for shard in batch.column(0).to_pylist():
                if shard in counts:
                    lengths = _array(files, f"{root}/lengths-{shard:05d}.bin", "<i8")
                    with files.open_output_stream(f"{root}/offsets-{shard:05d}.bin") as out:
                        out.write((bases[shard] + np.cumsum([0, *lengths])).astype("<i8").tobytes())
            yield batch

    spark.range(0, shards, 1, shards).mapInArrow(offsets, "id long").count()
    return shards


def read_token_files(spark: SparkSession, folder: str, tokenizer_path: str, shards: int) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) of each document, read from its files.

    start counts the ids of all documents before it, n_tokens its own with the end id;
    ids_crc32 is the checksum of its ids as little-endian unsigned 32-bit integers.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = arrow_files(folder)
        dtype = word_tokenizer(tokenizer_path).dtype
        for shard in (k for batch in batches for k in batch.column(0).to_pylist()):
            if files.get_file_info(f"{root}/offsets-{shard:05d}.bin").type == fs.FileType.NotFound:
                continue
            offsets = _array(files, f"{root}/offsets-{shard:05d}.bin", "<i8")
            documents = _array(files, f"{root}/documents-{shard:05d}.bin", "<i8")
            ids = _array(files, f"{root}/ids-{shard:05d}.bin", dtype)
            for at in range(0, len(documents), 5000):
                own = documents[at:at + 5000]
                edges = offsets[at:at + len(own) + 1]
                sums = [zlib.crc32(ids[a:b].astype("<u4").tobytes()) for a, b in zip(edges[:-1] - offsets[0], edges[1:] - offsets[0])]
                yield pa.record_batch(
                    [pa.array(own, mask=own == NULL_ID), pa.array(edges[:-1]), pa.array(np.diff(edges)), pa.array(sums, pa.int64())],
                    ["doc_id", "start", "n_tokens", "ids_crc32"])

    return (spark.range(0, shards, 1, shards)
            .mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long"))


def token_file_index(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write the whole documents table as token files below the checkpoint folder and read them back."""
    folder, path = run_dir(spark, "token-files"), vocabulary_path(tokenizer_dir)
    shards = write_token_files(table(spark, data_dir, "documents"), folder, path)
    return read_token_files(spark, folder, path, shards)
