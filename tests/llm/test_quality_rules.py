from __future__ import annotations

import math
import re
from collections import Counter

from pyspark.sql import functions as F

from churnkit.llm import quality_rules
from tests.llm.conftest import prose

SPACE = r"[\x20\x09-\x0D]+"


def plain(text):
    """The counts, from their definitions."""
    text = text or ""
    words = [w for w in re.split(SPACE, text) if w]
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    found = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if found[w] > 1 for k in range(5)}
    return (len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"),
            len(lines) - len(set(lines)), len(repeated), len(words) < 10 or 100 * len(repeated) > 20 * len(words))


def test_counts_and_verdicts(spark, documents):
    good = {i: prose(i, 40 + 7 * i) for i in range(60)}
    odd = {100: None, 101: "", 102: " \n\n\t ", 103: "a b c d e a b c d e", 104: "a a a a a a a a a a a a",
           105: "x y\nx y\n \n \nx y \nz" * 3, 106: "é漢\U0001F600 b\x0bc\x0cd\x1fe f\xa0g", 107: prose(5, 30_000),
           108: "one two three four five " + prose(8, 60) + " one two three four five", 109: "\r\n".join(["line"] * 30)}
    bad = {200: prose(1, 300).replace(" ", "### "), 201: prose(2, 300).upper() + "!!", 202: " | ".join(prose(3, 300).split())}
    texts = good | odd | bad
    docs = documents(texts.items()).withColumn("words", F.lit(3)).withColumn("kept", F.lit("yes"))
    got = {r.doc_id: r for r in quality_rules.judged(docs).collect()}
    assert got.keys() == texts.keys()
    for i, text in texts.items():
        r = got[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) == plain(text), i
        assert not (r.base_failed and r.kept)
    assert all(got[i].kept for i in good if not got[i].base_failed)
    assert not any(got[i].kept for i in bad)


def test_distance(spark):
    rows = spark.createDataFrame([([1.0, 0.0], [0.0, 1.0]), ([0.5, 0.5], [0.5, 0.5]), ([1.0, 0.0], [0.5, 0.5])], "p array<double>, q array<double>")
    got = [r[0] for r in rows.select(quality_rules.jensen_shannon(F.col("p"), F.col("q"))).collect()]
    half = (math.log(4 / 3) + 0.5 * math.log(2 / 3) + 0.5 * math.log(2)) / (2 * math.log(2))
    assert all(math.isclose(a, b, abs_tol=1e-9) for a, b in zip(got, [1, 0, math.sqrt(half)]))


def test_no_rows_and_no_language(spark, documents):
    assert quality_rules.judged(documents([])).count() == 0
    assert quality_rules.judged(documents([(1, prose(1, 100)), (1, prose(1, 100)), (None, None)], lang=None)).count() == 3
