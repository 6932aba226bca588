"""Finds customer keys that belong to one person, without any known pairs to learn from.

Registrations are compared if they share a way to reach somebody (address, phone or e-mail) and
a first name or a date of birth. That spares comparing everybody with everybody, but
leaves many pairs of housemates. How much each agreement tells is learned from the pairs
themselves: they are taken as a mix of one person's registrations and those of two
persons, and the shares and agreement rates of both kinds are those that explain the
counted comparisons best (expectation maximisation). Keys linked by a likely pair are one
person.
"""

from __future__ import annotations

import unicodedata

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnkit.functions.text import strip_whitespace
from churnkit.session import checkpointed

PERSONAL, CONTACTS = ("first_name", "birth_date"), ("address", "phone", "email")
COMPARED = ("identity", "surname", *CONTACTS)
#: Registrations that share a contact and a name or date; more are compared only where the other of the two is alike.
BLOCK = 100
LIKELY = 0.5

_ACCENTED = {c: unicodedata.normalize("NFD", c)[0] for c in map(chr, range(0xC0, 0x250))}
_ACCENTED = {c: plain for c, plain in _ACCENTED.items() if plain.isascii()}


def plain_text(c: Column) -> Column:
    """Lower case without accents and outer white space; null if nothing is left."""
    bare = F.translate(F.regexp_replace(F.lower(strip_whitespace(c)), r"\p{M}", ""), "".join(_ACCENTED), "".join(_ACCENTED.values()))
    return F.nullif(bare, F.lit(""))


def comparable(register: DataFrame) -> DataFrame:
    """The register with its fields in the form in which they are compared; street and city are one address."""
    return register.select(
        "customer_id", *(plain_text(F.col(c)).alias(c) for c in ("first_name", "surname", "birth_date", "email")),
        F.concat(plain_text(F.col("street")), F.lit(", "), plain_text(F.col("city"))).alias("address"),
        F.nullif(F.regexp_replace("phone", "[^0-9]", ""), F.lit("")).alias("phone"))


def _shortened(c: Column) -> Column:
    """The text, and the text without each of its characters; texts one typing error apart have one of these in common."""
    return F.array_distinct(F.concat(F.array(c), F.transform(
        F.sequence(F.lit(1), F.length(c)), lambda k: F.concat(F.substring(c, F.lit(1), k - 1), F.substring(c, k + 1, F.length(c))))))


def candidate_pairs(people: DataFrame) -> DataFrame:
    """(a, b): keys of registrations that share a contact and a first name or date of birth, the smaller first."""
    blocks = F.explode(F.array(*(
        F.struct(F.xxhash64(F.lit(f"{contact} {own}"), contact, own).alias("block"), F.col(other).alias("other"), (F.col(contact).isNotNull() & F.col(own).isNotNull()).alias("full"))
        for contact in CONTACTS for own, other in (PERSONAL, PERSONAL[::-1]))))
    rows = people.select("customer_id", blocks.alias("b")).where("b.full").select("customer_id", "b.block", "b.other")
    rows = rows.withColumn("n", F.count(F.lit(1)).over(Window.partitionBy("block"))).where("n > 1")
    crowded = rows.where(F.col("n") > BLOCK).select("customer_id", "block", F.explode(_shortened(F.coalesce("other", F.lit("")))).alias("other"))
    rows = rows.where(F.col("n") <= BLOCK).select("customer_id", "block", F.lit(None).cast("string").alias("other")).union(crowded)
    rows = rows.select("customer_id", F.xxhash64("block", "other").alias("block"))
    return (rows.select(F.col("customer_id").alias("a"), "block").join(rows.select(F.col("customer_id").alias("b"), "block"), "block")
            .where("a < b").select("a", "b").distinct())


def _compared(people: DataFrame, pairs: DataFrame) -> DataFrame:
    """The pairs with a level for each of COMPARED: 2 equal, 1 a typing error apart, 0 different, null unknown.

    First name and date of birth are one comparison, their identity, as good as the worse of the
    two: one of them agrees in nearly every pair, or it would not have been compared.
    """
    for side in ("a", "b"):
        pairs = pairs.join(people.select(F.col("customer_id").alias(side), F.struct(*PERSONAL, "surname", *CONTACTS).alias(f"of_{side}")), side)

    def level(field: str) -> Column:
        a, b = F.col(f"of_a.{field}"), F.col(f"of_b.{field}")
        near = F.arrays_overlap(_shortened(a), _shortened(b)) if field in PERSONAL else F.lit(False)
        return F.when(a == b, 2).when(near, 1).when(a != b, 0)

    name, date = map(level, PERSONAL)
    identity = F.when(name.isNotNull() & date.isNotNull(), F.least(name, date)).alias("identity")
    return pairs.select("a", "b", identity, *(level(f).alias(f) for f in COMPARED[1:]))


def match_probabilities(levels: np.ndarray, counts: np.ndarray, rounds: int = 200) -> np.ndarray:
    """For each combination of levels (-1 unknown), how likely such a pair is one person.

    ``counts`` says how many pairs have it. Starts from the belief that one person's
    registrations mostly agree, then alternates between sorting the pairs and
    learning the agreement rates of both kinds.
    """
    rates = np.empty((2, levels.shape[1], 3))
    rates[0], rates[1] = (0.6, 0.1, 0.3), (0.05, 0.05, 0.9)
    share = np.array([0.5, 0.5])
    known = levels >= 0
    for _ in range(rounds):
        chance = np.array([np.where(known, kind[np.arange(levels.shape[1]), np.maximum(levels, 0)], 1).prod(axis=1) for kind in rates]) * share[:, None]
        likely = chance / chance.sum(axis=0)
        weight = likely * counts
        share = weight.sum(axis=1) / counts.sum()
        for level in range(3):
            rates[:, :, level] = weight @ (levels == level) + 0.5
        rates /= rates.sum(axis=2, keepdims=True)
    return likely[1]


def linked_keys(links: DataFrame) -> DataFrame:
    """(customer_id, person_key): every key in ``links`` (a, b) with the smallest one it is connected to."""
    both = checkpointed(links.select("a", "b").union(links.select("b", "a")).distinct())
    labels = both.groupBy(F.col("a").alias("customer_id")).agg(F.least(F.min("a"), F.min("b")).alias("person_key"))
    while True:
        # A person has few keys, so the smallest one reaches them all after a few steps.
        spread = both.join(labels, both.b == labels.customer_id).groupBy("a").agg(F.min("person_key").alias("next"))
        found = checkpointed(labels.join(spread, F.col("customer_id") == F.col("a")).select(
            "customer_id", F.least("person_key", "next").alias("person_key"), (F.col("next") < F.col("person_key")).alias("changed")))
        labels = found.drop("changed")
        if found.where("changed").isEmpty():
            return labels


def person_keys(register: DataFrame) -> DataFrame:
    """(customer_id, person_key) for every row: the lowest key held by the same person, often their own.

    Case, accents, outer white space and the punctuation of phone numbers don't matter,
    and an unknown value is no agreement. One typing error in a first name or date of birth
    is forgiven. Keys are unique in ``register``.
    """
    people = checkpointed(comparable(register))
    pairs = checkpointed(_compared(people, candidate_pairs(people)))
    # At most a few hundred combinations of levels reach the driver.
    seen = pairs.groupBy(*(F.coalesce(f, F.lit(-1)).alias(f) for f in COMPARED)).count().toPandas()
    if seen.empty:
        return people.select("customer_id", F.col("customer_id").alias("person_key"))
    likely = seen[match_probabilities(seen[list(COMPARED)].to_numpy(), seen["count"].to_numpy()) > LIKELY]
    same = register.sparkSession.createDataFrame(likely[list(COMPARED)], ", ".join(f"{f} int" for f in COMPARED))
    links = pairs.select("a", "b", *(F.coalesce(f, F.lit(-1)).alias(f) for f in COMPARED)).join(F.broadcast(same), list(COMPARED), "left_semi")
    return people.select("customer_id").join(linked_keys(links), "customer_id", "left").select(
        "customer_id", F.coalesce("person_key", "customer_id").alias("person_key"))
