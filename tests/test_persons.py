"""Registrations of one person under several keys. All people are made up."""

from __future__ import annotations

import random

from churnkit.operators import persons

DDL = "customer_id long, first_name string, surname string, birth_date string, street string, city string, phone string, email string"
SYLLABLES = "ba de fi go lu ma ne ri so ta ve wi zo ka pe".split()


class People:
    def __init__(self, seed: int):
        self.draw = random.Random(seed)
        self.names = [self.word(2, 4) for _ in range(150)]

    def word(self, least, most):
        return "".join(self.draw.choices(SYLLABLES, k=self.draw.randint(least, most)))

    def date(self):
        return f"{self.draw.randint(1935, 2007)}-{self.draw.randint(1, 12):02}-{self.draw.randint(1, 28):02}"

    def contact(self):
        return {"street": f"{self.word(3, 5)} {self.draw.randint(1, 99)}", "city": self.word(2, 3),
                "phone": f"0{self.draw.randrange(10**9):09}"}

    def new(self):
        return {"first_name": self.draw.choice(self.names), "surname": self.word(2, 4), "birth_date": self.date(), **self.contact(),
                "email": f"{self.word(4, 6)}@example.org"}

    def housemate(self, of):
        kind = self.draw.choice(("twin", "child", "other"))
        return {**of, "email": f"{self.word(4, 6)}@example.org",
                "first_name": of["first_name"] if kind == "child" else self.draw.choice([n for n in self.names if n != of["first_name"]]),
                "birth_date": of["birth_date"] if kind == "twin" else self.date()}

    def typing_error(self, text):
        at = self.draw.randrange(len(text) - 1)
        digit = self.draw.choice("0123456789" if text[at].isdigit() else "aeiou")
        return self.draw.choice([text[:at] + digit + text[at + 1:], text[:at] + text[at + 1:], text[:at] + text[at + 1] + text[at] + text[at + 2:]])

    def again(self, of):
        fresh, copy = self.new(), dict(of)
        for part in self.draw.sample((("surname",), ("street", "city"), ("phone",), ("email",)), self.draw.randint(0, 2)):
            copy |= {c: fresh[c] for c in part}
        field = self.draw.choice(("first_name", "birth_date"))
        return copy | {field: self.typing_error(copy[field])}


def row(key, person):
    return (key, *(person[c.split()[0]] for c in DDL.split(", ")[1:]))


def test_keys_of_one_person_are_found(spark):
    made = People(2)
    people = [made.new() for _ in range(1200)]
    people += [made.housemate(made.draw.choice(people)) for _ in range(300)]
    copies = {2000 + n: made.draw.randrange(len(people)) for n in range(150)}
    rows = [row(i, p) for i, p in enumerate(people)] + [row(key, made.again(people[i])) for key, i in copies.items()]
    got = {r.customer_id: r.person_key for r in persons.person_keys(spark.createDataFrame(rows, DDL)).collect()}
    assert got.keys() == {r[0] for r in rows}
    first = {}
    right = sum(got[key] == got[i] for key, i in copies.items())
    assert right >= 0.95 * len(copies)
    for key in range(len(people)):
        first.setdefault(got[key], []).append(key)
    assert sum(len(keys) for keys in first.values() if len(keys) > 1) <= 0.01 * len(people)


def test_writing_does_not_matter(spark):
    person = People(1).new() | {"first_name": "Zoé", "surname": "Núñez"}
    other = person | {"first_name": "\u00a0ZOE ", "surname": "NUNEZ", "city": person["city"].upper(),
                      "phone": f"({person['phone'][:4]}) {person['phone'][4:7]}-{person['phone'][7:]}"}
    a, b = persons.comparable(spark.createDataFrame([row(1, person), row(2, other)], DDL)).collect()
    assert a[1:] == b[1:]
    nobody = persons.comparable(spark.createDataFrame([(3, *[None] * 7), (4, *[" "] * 7)], DDL)).collect()
    assert all(v is None for r in nobody for v in r[1:])


def test_crowded_blocks_keep_similar_pairs(spark, monkeypatch):
    monkeypatch.setattr(persons, "BLOCK", 3)
    # Everybody gave the same phone number.
    made = People(3)
    rows = [row(i, made.new() | {"phone": "0000", "first_name": "Ann"}) for i in range(40)]
    rows.append(row(99, dict(zip([c.split()[0] for c in DDL.split(", ")][1:], rows[5][1:])) | {"birth_date": made.typing_error(rows[5][3]), "email": None}))
    pairs = {tuple(r) for r in persons.candidate_pairs(persons.comparable(spark.createDataFrame(rows, DDL))).collect()}
    assert (5, 99) in pairs and len(pairs) < 40


def test_odd_registers(spark):
    empty = spark.createDataFrame([], DDL)
    assert persons.person_keys(empty).count() == 0
    rows = [(1, *[None] * 7), (2, *[None] * 7), (3, "Ann", None, None, None, None, "1", None)]
    assert {tuple(r) for r in persons.person_keys(spark.createDataFrame(rows, DDL)).collect()} == {(1, 1), (2, 2), (3, 3)}
