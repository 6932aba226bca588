"""Licence notices in documents: which passages grant or withhold rights, and under which licence.

A paragraph is a line. A logistic regression over hashed word n-grams gives stretches of
it a probability for every licence family. The stretches overlap and are about as long as
notices are, so that a notice is found however much other text its line has.
The regression is trained on notices as they are commonly written, on mutilated copies of
them, and on a bounded sample of ordinary text. Notices of licences outside the listed
families are a class of their own, unknown. A stretch that looks like a notice is compared
with the notices of its family; if it shares too little with them, the family is unknown too.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnkit.llm.shared import small_batches, table, utf8
from churnkit.llm.spans import blocks, mix, word_hashes

#: How notices of each family are commonly worded.
NOTICES = {
    "apache": ["Licensed under the Apache License, Version 2.0.",
               "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License.",
               "SPDX-License-Identifier: Apache-2.0"],
    "mit": ["Released under the MIT License.", "This project is licensed under the terms of the MIT license.",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
            "SPDX-License-Identifier: MIT"],
    "bsd": ["Licensed under the BSD 3-Clause License.", "Use of this source code is governed by a BSD-style license.",
            "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
            "SPDX-License-Identifier: BSD-3-Clause"],
    "gpl": ["This work is licensed under the GNU General Public License, version 3.",
            "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License",
            "SPDX-License-Identifier: GPL-3.0-only"],
    "mozilla": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
                "SPDX-License-Identifier: MPL-2.0"],
    "creative-commons": ["This work is licensed under a Creative Commons Attribution 4.0 International License.", "Licensed under CC BY 4.0.",
                         "Licensed under CC BY-SA 4.0.", "This article is available under the CC BY license.", "Released into the public domain under CC0 1.0."],
    "creative-commons-noncommercial": ["Licensed under CC BY-NC 4.0.", "Licensed under CC BY-NC-SA 4.0.",
                                       "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."],
    "reserved": ["All rights reserved.", "Copyright 2020 the authors. All rights reserved.",
                 "No part of this publication may be reproduced without the prior written permission of the publisher."],
    "unknown": ["This software is provided 'as-is', without any express or implied warranty.",
                "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it and redistribute it freely",
                "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted",
                "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0",
                "Distributed under the Boost Software License, Version 1.0.",
                "You may redistribute this package under the terms of the Artistic License 2.0.",
                "This is free and unencumbered software released into the public domain.",
                "Licensed under the EUPL, Version 1.2 or later.",
                "This Font Software is licensed under the SIL Open Font License, Version 1.1.",
                "This database is made available under the Open Database License.",
                "Contains public sector information licensed under the Open Government Licence v3.0.",
                "Permission is granted to copy, distribute and/or modify this document under the terms of the GNU Free Documentation License",
                "Use of this software is subject to the terms of the end user license agreement.",
                "This program is distributed without any warranty; without even the implied warranty of merchantability or fitness for a particular purpose.",
                "You are free to copy, share and adapt this text as long as this notice is kept.",
                "SPDX-License-Identifier: ISC"],
}
#: Notices of any other licence; its name goes into the braces.
ANY_LICENCE = ["Licensed under the {} License.", "Released under the {} License, version 2.", "This work is licensed under the terms of the {} licence.",
               "This software is distributed under the {} Public License.", "The data is available under the {} licence.",
               "This file is made available under the terms of the {} License, version 1.0.", "Licensed under {} v3.", "Licensed under the {}.", "The code is released under the {} License.",
               "Covered by the {} License, version 1.1.", "It may be redistributed under the same terms as {} itself.", "SPDX-License-Identifier: {}"]
#: Ordinary sentences with words that notices have too.
NO_NOTICES = ["She renewed her driving licence at the town hall last week.", "The restaurant lost its liquor license after the inspection.",
              "The software is provided by the company to all of its customers.", "He asked for permission to leave the room before the end.",
              "The court ruled that the rights of the workers had been ignored.", "A license is required for fishing in this part of the river.",
              "The table in the corner was reserved for the authors of the book.", "The terms of the agreement were made public in the spring.",
              "The warranty covers repairs for two years from the day of purchase.", "They discussed copyright law and free software in the afternoon.",
              "The new version of the program is available for all systems.", "The city distributed free copies of the map to any person who asked."]
#: Text with such wording may be a notice that no list has, so it isn't learned as ordinary.
MAYBE_NOTICE = re.compile(rb"licen[cs]ed under|under (the|a|an) [^.]{0,80}licen[cs]e|licen[cs]e-identifier|rights reserved|permission (is|to use)"
                          rb"|as[- ]is\W|implied warrant|public domain|(re)?distributed under|may not be (copied|reproduced)", re.I)
FAMILIES = ["none", *NOTICES]
#: At most so many documents, of at most so many characters each, give ordinary paragraphs.
SAMPLE_DOCUMENTS = 400
SAMPLE_CHARACTERS = 20_000
COPIES = 60
#: Words in the stretches that are looked at, each a quarter of its length after the one before.
LENGTHS = (4, 8, 16, 32)
#: Words whose stretches are looked at together.
WORDS_AT_ONCE = 1 << 15
SLOTS = 1 << 20
LONGEST_GRAM = 3
#: Share of stretches that are notices, far lower in documents than among the training ones.
NOTICE_SHARE = 0.05
#: Least probability of being a notice at all; least share of a known notice's word pairs
#: to be taken for that notice's family.
MIN_NOTICE = 0.5
MIN_LIKENESS = 0.6
PUNCTUATION = b""".,;:()"'!?"""


def hashed(paragraphs: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the paragraphs' words, and the number of words of each. Case and punctuation don't count."""
    return word_hashes([p.lower().translate(None, PUNCTUATION) for p in paragraphs])


def gram_slots(words: np.ndarray) -> Iterator[np.ndarray]:
    """For n from 1 to LONGEST_GRAM, the slots of all n words in a row."""
    gram = words
    yield (gram % np.uint64(SLOTS)).astype(np.int64)
    for n in range(1, LONGEST_GRAM):
        gram = mix(gram[:-1] * np.uint64(7) + words[n:])
        yield (gram % np.uint64(SLOTS)).astype(np.int64)


def stretches(counts: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each of LENGTHS: paragraph, first word and end of all stretches, in order.

    ``counts`` are the words of each paragraph. Words are numbered through all of them. One
    no longer than the greatest length is also a stretch as a whole.
    """
    begins = np.cumsum(counts) - counts
    for shorter, length in zip((0, *LENGTHS), LENGTHS):
        own = np.flatnonzero(counts > shorter)
        step = length // 4
        spare = np.maximum(counts[own] - length, 0)
        number = -(-spare // step) + 1
        owner = np.repeat(own, number)
        turn = np.arange(len(owner)) - np.repeat(np.cumsum(number) - number, number)
        first = begins[owner] + np.minimum(turn * step, np.repeat(spare, number))
        yield owner, first, np.minimum(first + length, begins[owner] + counts[owner])


class Classifier:
    """Multinomial logistic regression with calibrated probabilities."""

    def __init__(self, paragraphs: list[bytes], families: np.ndarray, seed: int = 1):
        held_out = np.random.default_rng(seed).random(len(paragraphs)) < 0.2
        self.weights = np.zeros((SLOTS, len(FAMILIES)), dtype=np.float32)
        self.bias = np.zeros(len(FAMILIES), dtype=np.float32)
        self.temperature, self.shift = 1.0, 0.0
        words, counts = hashed(paragraphs)
        of_word = np.repeat(np.arange(len(counts)), counts)
        slots, owner = [], []
        for n, found in enumerate(gram_slots(words)):
            inside = of_word[:len(of_word) - n] == of_word[n:]
            slots.append(found[inside])
            owner.append(of_word[n:][inside])
        used, column, times = np.unique(np.concatenate(slots), return_inverse=True, return_counts=True)
        # What was seen once says nothing about other texts.
        kept = times > 1
        again = kept[column]
        used, column = used[kept], (np.cumsum(kept) - 1)[column[again]]
        truth = np.eye(len(FAMILIES))[families]
        weights, bias = np.zeros((len(used), len(FAMILIES))), np.zeros(len(FAMILIES))
        owner = np.concatenate(owner)[again]
        learn = (~held_out)[owner]
        rows, columns = owner[learn], column[learn]
        by_row, by_column = grouped(rows, columns), grouped(columns, rows)
        scale, bias_scale = np.zeros_like(weights), np.zeros_like(bias)
        for _ in range(150):
            logits = totals(weights, *by_row, len(paragraphs)) + bias
            error = (softmax(logits) - truth) * (~held_out)[:, None]
            slope = totals(error, *by_column, len(used)) + 0.01 * weights
            scale += slope ** 2
            weights -= 0.3 * slope / np.sqrt(scale + 1e-6)
            slope = error.sum(axis=0)
            bias_scale += slope ** 2
            bias -= 0.3 * slope / np.sqrt(bias_scale + 1e-6)
        self.weights[used], self.bias[:] = weights, bias
        if held_out.any():
            ends = np.cumsum(counts)
            logits, rows = self.logits(self.sums(words), ends - counts, ends)[held_out], truth[held_out]
            loss = {t: -np.log((softmax(logits / t) * rows).sum(axis=1) + 1e-12).mean() for t in (0.5, 0.7, 1, 1.4, 2, 3, 4)}
            self.temperature = min(loss, key=loss.get)
        trained = min(max((families > 0).mean(), NOTICE_SHARE), 0.99)
        self.shift = np.log((1 - NOTICE_SHARE) / (1 - trained)) - np.log(NOTICE_SHARE / trained)

    def sums(self, words: np.ndarray) -> list[np.ndarray]:
        """For n from 1 to LONGEST_GRAM, the running sum of the weights of all n words in a row; each counts at its last word."""
        found = []
        for n, slots in enumerate(gram_slots(words)):
            found.append(np.zeros((len(words) + 1, len(FAMILIES))))
            np.cumsum(self.weights[slots], axis=0, dtype=float, out=found[-1][n + 1:])
        return found

    def logits(self, sums: list[np.ndarray], first: np.ndarray, end: np.ndarray) -> np.ndarray:
        """For each stretch [first, end) of the words behind ``sums``, the weights of all n-grams within it."""
        total = np.tile(self.bias.astype(float), (len(first), 1))
        for n, own in enumerate(sums):
            total += own[end]
            total -= own[np.minimum(first + n, end)]
        return total

    def once(self, words: np.ndarray) -> np.ndarray:
        """Probabilities of one stretch if repeated n-grams count once, so that a word said over and over is no notice."""
        logits = (self.bias + self.weights[np.unique(np.concatenate(list(gram_slots(words))))].sum(axis=0, dtype=float)) / self.temperature
        logits[0] += self.shift
        return softmax(logits[None])[0]

    def found(self, paragraphs: list[bytes]) -> Iterator[tuple[int, int, int, np.ndarray]]:
        """Paragraph, first word, end and probabilities of every stretch that looks like a notice, words numbered by paragraph."""
        words, counts = hashed(paragraphs)
        begins = np.cumsum(counts) - counts
        by_length = list(stretches(counts))
        for begin in range(0, len(words), WORDS_AT_ONCE):
            sums = self.sums(words[begin:begin + WORDS_AT_ONCE + max(LENGTHS)])
            for owner, first, end in by_length:
                some = slice(*np.searchsorted(first, (begin, begin + WORDS_AT_ONCE)))
                logits = self.logits(sums, first[some] - begin, end[some] - begin) / self.temperature
                logits[:, 0] += self.shift
                # The others together are at most so many times the greatest of them.
                may = np.flatnonzero(logits[:, 1:].max(axis=1, initial=-np.inf) + np.log(len(FAMILIES) / MIN_NOTICE) >= logits[:, 0])
                likely = may[1 - softmax(logits[may])[:, 0] >= MIN_NOTICE] + some.start
                for k in likely:
                    own = self.once(words[first[k]:end[k]])
                    if 1 - own[0] >= MIN_NOTICE:
                        yield int(owner[k]), int(first[k] - begins[owner[k]]), int(end[k] - begins[owner[k]]), own


def grouped(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The different keys, where the values of each begin, and all values in order of their keys."""
    order = np.argsort(keys, kind="stable")
    found, begins = np.unique(keys[order], return_index=True)
    return found, begins, values[order]


def totals(rows: np.ndarray, keys: np.ndarray, begins: np.ndarray, values: np.ndarray, n: int) -> np.ndarray:
    """For each of ``n`` keys, the sum of the rows that its values name."""
    found = np.zeros((n, rows.shape[1]))
    if len(keys):
        found[keys] = np.add.reduceat(rows[values], begins, axis=0)
    return found


def softmax(logits: np.ndarray) -> np.ndarray:
    shares = np.exp(logits - logits.max(axis=1, keepdims=True, initial=-np.inf))
    return shares / shares.sum(axis=1, keepdims=True)


def word_pairs(paragraph: bytes) -> set[tuple[bytes, ...]]:
    words = paragraph.lower().translate(None, PUNCTUATION).split()
    return set(zip(words, words[1:]))


@cache
def known_pairs(family: str) -> list[set[tuple[bytes, ...]]]:
    return [word_pairs(n.encode()) for n in NOTICES[family]]


@cache
def notice_words() -> set[bytes]:
    """Words of four letters or more that notices are written with."""
    known = " ".join([*(n for own in NOTICES.values() for n in own), *ANY_LICENCE])
    return {w for w in known.encode().lower().translate(None, PUNCTUATION).split() if len(w) > 3}


def likeness(paragraph: bytes, family: str) -> float:
    """The largest share of a family's notice whose word pairs the paragraph has."""
    own = word_pairs(paragraph)
    return max(len(own & pairs) / len(pairs) for pairs in known_pairs(family) if pairs)


def train(docs: DataFrame) -> Classifier:
    """A classifier whose ordinary text comes from a sample of ``docs`` (text), chosen by hash."""
    sample = (docs.select("text").where(F.length("text").between(1, SAMPLE_CHARACTERS))
              .orderBy(F.xxhash64("text")).limit(SAMPLE_DOCUMENTS).collect())
    draw = random.Random(1)
    ordinary = []
    for line in dict.fromkeys(line.encode() for r in sample for line in r.text.split("\n")):
        words = line.split()
        while words:
            length = draw.choice(LENGTHS)
            ordinary.append(b" ".join(words[:length]))
            words = words[length:]
    ordinary = [p for p in dict.fromkeys(ordinary) if not MAYBE_NOTICE.search(p) and max(likeness(p, f) for f in NOTICES) < 0.5]
    plain = [n.encode() for n in NO_NOTICES]
    # Words never seen before are no sign of a notice: without any known word, a text is ordinary.
    texts = ordinary + plain * (COPIES // 4) + [b""] * (COPIES + len(ordinary) // 10)
    families = [0] * len(texts)
    around = [p.split() for p in ordinary + plain]
    name = lambda: " ".join("".join(draw.choices("abcdefghijklmnoprstuvwz", k=draw.randint(3, 9))) for _ in range(draw.randint(1, 3)))
    for number, family in enumerate(NOTICES, 1):
        for notice in NOTICES[family] + (ANY_LICENCE if family == "unknown" else []):
            for _ in range(COPIES):
                words = notice.replace("{}", name()).encode().split()
                kept = [w for w in words if draw.random() > 0.1] or words
                if draw.random() < 0.5:
                    # As much other text as the shortest stretch that holds the notice can have.
                    room = draw.randint(0, max(0, next((n for n in LENGTHS if n * 3 // 4 >= len(kept)), LENGTHS[-1]) - len(kept)))
                    before = draw.randint(0, room)
                    kept = draw.choice(around)[:before] + kept + draw.choice(around)[:room - before]
                texts.append(b" ".join(kept))
                families.append(number)
    return Classifier(texts, np.array(families))


def spoken(paragraph: bytes) -> list[bytes]:
    """The paragraph's words as written, without those that are only punctuation."""
    return [w for w in paragraph.split() if w.translate(None, PUNCTUATION)]


def passages(paragraphs: list[bytes], classifier: Classifier) -> Iterator[tuple[int, str, float, float, bytes]]:
    """Paragraph, family, probability, likeness and text of each notice, in order.

    Overlapping stretches that look like notices are one passage. It has one notice for each
    family that is sure, or else one of unknown family. The text of a notice is its
    paragraph, or the stretch if the paragraph is longer than any stretch.
    """
    hits = []
    split = -1
    for hit in sorted(classifier.found(paragraphs), key=lambda hit: hit[:3]):
        if hit[0] != split:
            split, words = hit[0], spoken(paragraphs[hit[0]])
        # Other words can have the slots of a notice's by chance.
        if not notice_words().isdisjoint(b" ".join(words[hit[1]:hit[2]]).lower().translate(None, PUNCTUATION).split()):
            hits.append((*hit, words))
    at = 0
    while at < len(hits):
        paragraph, _, reach, _, words = hits[at]
        rated = []
        while at < len(hits) and hits[at][0] == paragraph and (not rated or hits[at][1] < reach):
            _, first, end, shares, _ = hits[at]
            best = 1 + int(np.argmax(shares[1:]))
            text = b" ".join(words[first:end])
            like = likeness(text, FAMILIES[best])
            sure = FAMILIES[best] != "unknown" and like >= MIN_LIKENESS and shares[best] >= MIN_NOTICE * (1 - shares[0])
            rated.append((sure, like, float(shares[best]), first, end, FAMILIES[best] if sure else "unknown", float(1 - shares[0]), text))
            reach = max(reach, end)
            at += 1
        taken: list[tuple] = []
        for hit in sorted(rated, key=lambda hit: hit[:3], reverse=True):
            sure, _, _, first, end, family, _, _ = hit
            apart = all(family != t[5] and 4 * (min(end, t[4]) - max(first, t[3])) <= end - first for t in taken)
            if not taken or sure and apart:
                taken.append(hit)
        for _, like, _, _, _, family, probability, text in sorted(taken, key=lambda hit: hit[3]):
            yield paragraph, family, probability, like, paragraphs[paragraph] if len(words) <= max(LENGTHS) else text


def notices(docs: DataFrame, classifier: Classifier) -> DataFrame:
    """One row for each licence notice in ``docs`` (doc_id, text).

    doc_id, paragraph (its line, from 0), family (or "unknown"), probability that it is a
    notice, likeness to the nearest notice of the likeliest family, and its text as by
    ``passages``. Documents without a notice, and null or empty texts, give no row. Rows with
    null or repeated doc_ids are scanned like others.
    """
    sent = docs.sparkSession.sparkContext.broadcast(classifier)  # SLOTS weights for each family

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = sent.value
        for batch in small_batches(batches, 1000):
            ids, at, found = batch.column(0), 0, []
            for some in blocks(t.as_py() for t in batch.column(1)):
                lines = [t.split(b"\n") for t in some]
                flat = [line for own in lines for line in own]
                first = np.cumsum([0, *map(len, lines)])
                for i, family, probability, like, notice in passages(flat, model):
                    text = int(np.searchsorted(first, i, side="right")) - 1
                    found.append((ids[at + text].as_py(), int(i - first[text]), family, probability, like, notice.decode("utf-8", "replace")))
                at += len(some)
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found), types)], names)

    names = ["doc_id", "paragraph", "family", "probability", "likeness", "notice"]
    types = [pa.int64(), pa.int64(), pa.string(), pa.float64(), pa.float64(), pa.string()]
    return (docs.select(F.col("doc_id").cast("long"), utf8("text").alias("text"))
            .mapInArrow(run, "doc_id long, paragraph long, family string, probability double, likeness double, notice string"))


def document_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices in the whole documents table."""
    docs = table(spark, data_dir, "documents")
    return notices(docs, train(docs))
