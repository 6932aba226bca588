"""Turns a table of documents into packed training batches.

The stages, each over all that the one before it kept:

1. documents that a language model of trusted text finds too surprising go;
2. documents that are too short, repeat themselves, or are spread unlike their language go;
3. of near-duplicate documents one stays;
4. passages that also stand elsewhere are cut out;
5. what is left is packed into batches of similar length.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnkit.llm import packing, quality_model, quality_rules, repeats, simhash
from churnkit.llm.shared import table
from churnkit.llm.token_files import vocabulary_path
from churnkit.session import run_dir


#: Shared passages go from this length on: some fifty words.
PASSAGE_BYTES = 250


def predictable(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose perplexity is within the limit of their language; the model learns from those that labels call good."""
    return quality_model.passing(docs, quality_model.trusted_sample(docs, table(spark, data_dir, "labels")))


def well_formed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return quality_rules.passing(docs)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group with similar fingerprints."""
    return simhash.one_of_each_group(docs)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, without the passages they share; n_chars is that of the text left."""
    return repeats.with_passages_removed(docs, PASSAGE_BYTES).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def in_batches(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The place of every document in a training batch."""
    return packing.packed(packing.with_lengths(docs, vocabulary_path()))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality classifier", predictable),
    ("quality rules", well_formed),
    ("near duplicates", without_near_duplicates),
    ("repeated passages", without_repeated_passages),
    ("packing", in_batches),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents table after all stages; each one's result is written below the checkpoint folder and read by the next."""
    docs, folder = table(spark, data_dir, "documents"), run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES, 1):
        path = f"{folder}/{number}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
