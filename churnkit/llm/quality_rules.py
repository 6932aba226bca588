"""Quality rules: documents whose characters or common words are spread unlike their language.

Every document gets two histograms: its characters by class, and its words by the most
common words of its language. Both are compared with the language's reference by
Jensen-Shannon distance (0 equal, 1 disjoint). The reference is the median document's
histogram, which a minority of bad documents doesn't move. Short documents are not
judged by distance, as their histograms say little.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnkit.llm.shared import checkpointed, table

SPACE = r"[\x20\x09-\x0D]+"
#: The most common words by language.
COMMON_WORDS = {
    "en": ["the", "of", "and", "to", "in", "is", "that", "it", "for", "on", "with", "as", "are", "by"],
    "de": ["der", "die", "und", "das", "in", "den", "von", "zu", "ist", "mit", "ein", "für", "nicht", "auf"],
    "fr": ["le", "la", "les", "de", "des", "et", "un", "une", "en", "du", "est", "que", "dans", "pour"],
    "es": ["el", "la", "los", "de", "que", "y", "en", "un", "una", "es", "por", "con", "para", "se"],
}
WINDOW = 5
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
#: Least words for a verdict by distance, and the largest distances that pass.
MIN_WORDS_CHARACTERS = 80
MAX_CHARACTER_DISTANCE = 0.19
MIN_WORDS_COMMON = 100
MAX_COMMON_DISTANCE = 0.25
#: Parts into which the rows of each language are split when they meet its reference.
PARTS_PER_LANGUAGE = 256


def _row_key() -> Column:
    """What a row's verdict depends on, and its id."""
    return F.xxhash64("doc_id", "lang", "text")


def _measures(docs: DataFrame) -> DataFrame:
    """doc_id, lang and text of ``docs`` turned into counts; one row each."""
    every = sorted({w for words in COMMON_WORDS.values() for w in words})
    rest = F.col("text")
    rows = docs.select("doc_id", _row_key().alias("row_key"), F.coalesce("lang", F.lit("")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    rows = rows.select("*", F.regexp_replace(rest, r"\p{Ll}+", "").alias("no_lower"),
                       F.array_remove(F.split("text", SPACE), "").alias("words"),
                       F.filter(F.split("text", "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]")).alias("lines"))
    rows = rows.select("*", F.regexp_replace("no_lower", SPACE, "").alias("dense"),
                       F.transform("words", lambda w: F.xxhash64(w)).alias("hashes"),
                       F.filter("words", lambda w: w.isin(every)).alias("common"))
    rows = rows.select("*", F.regexp_replace("dense", r"[#*$%&|<>]+", "").alias("no_symbols"),
                       F.transform(F.slice("hashes", 1, F.greatest(F.size("hashes") - WINDOW + 1, F.lit(0))),
                                   lambda h, i: F.xxhash64(h, *(F.get("hashes", i + k) for k in range(1, WINDOW)))).alias("windows"))
    once = F.size(F.array_distinct("windows")) == F.size("windows")
    by_hash = F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    rows = rows.select("*", F.regexp_replace("no_symbols", r"\p{Lu}+", "").alias("no_upper"),
                       F.when(~once, by_hash).alias("by_hash"))
    # Windows found twice or more stand next to each other once sorted by hash.
    again = F.filter("by_hash", lambda x, i: x.h.eqNullSafe(F.get("by_hash", i - 1).h) | x.h.eqNullSafe(F.get("by_hash", i + 1).h))
    rows = rows.select("*", F.sort_array(F.transform(again, lambda x: x.i)).alias("starts"))
    covered = F.aggregate(
        F.transform("starts", lambda s, i: F.least(F.lit(WINDOW), F.coalesce(F.get("starts", i + 1) - s, F.lit(WINDOW)))),
        F.lit(0).cast("long"), lambda a, x: a + x)
    listed = F.coalesce(F.create_map(*[F.lit(x) for k, v in COMMON_WORDS.items() for x in (k, v)])[F.col("lang")],
                        F.array().cast("array<string>"))
    length = lambda name: F.length(name).cast("long")
    characters = {
        "lower": length("text") - length("no_lower"),
        "upper": length("no_symbols") - length("no_upper"),
        "space": length("no_lower") - length("dense"),
        "symbol": length("dense") - length("no_symbols"),
        "stop": length("no_upper") - length("no_stops"),
        "other": length("no_stops"),
    }
    n_words = F.size("words").cast("long")
    rows = rows.select("*", F.regexp_replace("no_upper", r"[.,;:'-]+", "").alias("no_stops"), listed.alias("listed"))
    found = F.transform("listed", lambda w: F.size("common") - F.size(F.array_remove("common", w)))
    # Columns of their own, as the shares read each several times.
    rows = rows.select("*", found.cast("array<long>").alias("found"), F.array(*characters.values()).alias("character_counts"))
    rows = rows.select("*", F.concat("found", F.array(n_words - _sum(F.col("found")))).alias("common_counts"))
    return rows.select(
        "doc_id", "row_key", "lang", n_words.alias("n_words"), (length("text") - characters["space"]).alias("word_chars"),
        characters["symbol"].alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words"),
        _shares(F.col("character_counts")).alias("characters"),
        _shares(F.col("common_counts")).alias("common"))


def _sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda a, x: a + x)


def _shares(counts: Column) -> Column:
    """The values scaled to sum to 1, or left at 0."""
    total = F.greatest(_sum(counts), F.lit(1e-9))
    return F.transform(F.arrays_zip(counts.alias("n"), F.array_repeat(total, F.size(counts)).alias("total")), lambda x: x.n / x.total)


def jensen_shannon(p: Column, q: Column) -> Column:
    """Distance of two arrays of shares: 0 if they are equal, 1 if they have no bin in common."""
    half = lambda a, b: F.when(a > 0, a * F.log(2 * a / (a + b))).otherwise(0.0)
    divergence = _sum(F.zip_with(p, q, lambda a, b: half(a, b) + half(b, a))) / (2 * math.log(2))
    return F.sqrt(F.greatest(divergence, F.lit(0.0)))


def _references(rows: DataFrame) -> DataFrame:
    """For each language the median share of every bin, scaled to sum to 1."""
    def medians(bins: str) -> DataFrame:
        return (rows.where(F.col("n_words") >= MIN_WORDS_CHARACTERS).select("lang", F.posexplode(bins))
                .groupBy("lang", "pos").agg(F.percentile_approx("col", 0.5, 1000).alias("median"))
                .groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("pos", "median"))).alias("bins"))
                .select("lang", _shares(F.transform("bins", lambda b: b.median)).alias(f"usual_{bins}")))
    return medians("characters").join(medians("common"), "lang")


def _judged(docs: DataFrame) -> DataFrame:
    """The columns of ``judged``, and row_key."""
    rows = checkpointed(_measures(docs))
    # Most documents may share a language, so its rows are dealt over several tasks.
    references = _references(rows).withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(PARTS_PER_LANGUAGE - 1).cast("long"))))
    rows = (rows.withColumn("part", F.monotonically_increasing_id() % PARTS_PER_LANGUAGE)
            .join(references, ["lang", "part"], "left"))
    base_failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    distance = lambda bins, least: F.when(F.col("n_words") >= least, jensen_shannon(F.col(bins), F.col(f"usual_{bins}")))
    rows = rows.select("doc_id", "row_key", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                       base_failed.alias("base_failed"),
                       distance("characters", MIN_WORDS_CHARACTERS).alias("character_distance"),
                       distance("common", MIN_WORDS_COMMON).alias("common_distance"))
    passes = (F.coalesce(F.col("character_distance") <= MAX_CHARACTER_DISTANCE, F.lit(True))
              & F.coalesce(F.col("common_distance") <= MAX_COMMON_DISTANCE, F.lit(True)))
    return rows.withColumn("kept", ~F.col("base_failed") & passes)


def judged(docs: DataFrame) -> DataFrame:
    """Counts, distances and the verdict for every row of ``docs`` (doc_id, text, lang, ...).

    - n_words, word_chars, n_symbols: words, characters in words, and characters of
      ``#*$%&|<>``;
    - n_dup_lines: lines with a word that equal an earlier line;
    - n_repeat_words: words inside five-word windows that the text has twice or more;
    - base_failed: under 10 words, or over 20 % of the words repeated;
    - character_distance, common_distance: from the language's reference, null where the
      text is too short to say;
    - kept: false if base_failed or a distance is too large.

    A null text has no words. A null or unlisted language has a reference of its own
    for characters and none for words. Repeated rows are judged alike.
    """
    return _judged(docs).drop("row_key")


def passing(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that ``judged`` keeps, with all their columns."""
    rejected = checkpointed(_judged(docs).where(~F.col("kept")).select("row_key").distinct())
    return docs.join(rejected, _row_key() == rejected["row_key"], "left_anti")


def document_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality verdicts for the whole documents table."""
    return judged(table(spark, data_dir, "documents"))
