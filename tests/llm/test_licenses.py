from __future__ import annotations

from churnkit.llm import licenses
from tests.llm.conftest import prose


def test_finds_notices_and_leaves_prose_alone(documents):
    plain = [(i, prose(i, 80).replace(". ", ".\n")) for i in range(150)]
    marked = [(1000 + i, f"{prose(i, 30)}\n{notice}\n{prose(i + 500, 20)}")
              for i, notice in enumerate(n for f in licenses.NOTICES.values() for n in f)]
    extra = [(2000, "Code here is licensed under the apache license version 2.0!"), (2001, "See below. Released under the MIT License."),
             (2003, None), (2004, ""), (None, "Released under the MIT License."),
             (2005, prose(9, 30_000))]
    classifier = licenses.train(documents(plain[:100]))
    got = {r.doc_id: r for r in licenses.notices(documents(plain[100:] + marked + extra), classifier).collect()}
    want = [f for f, own in licenses.NOTICES.items() for _ in own]
    assert [got[1000 + i].family for i in range(len(want))] == want
    assert all(got[1000 + i].paragraph == 1 for i in range(len(want)))
    assert (got[2000].family, got[2001].family, got[None].family) == ("apache", "mit", "mit")
    assert not {i for i in got if i is not None and (i < 1000 or i in (2003, 2004, 2005))}


def test_finds_notices_inside_long_lines(documents):
    classifier = licenses.train(documents([(i, prose(i, 80)) for i in range(100)]))
    rows, want = [], {}
    for n in (20, 200, 2000):
        for family, own in licenses.NOTICES.items():
            for notice in own:
                want[len(rows)] = [family]
                rows.append((len(rows), f"{prose(500 + len(rows), n // 2)} {notice} {prose(900 + len(rows), n // 2)}"))
    want[len(rows)] = ["mit", "apache"]
    rows.append((len(rows), f"{prose(7, 90)} Released under the MIT License. {prose(8, 90)} Licensed under the Apache License, Version 2.0."))
    got = {i: [] for i in want}
    for r in licenses.notices(documents(rows), classifier).collect():
        assert r.paragraph == 0
        got[r.doc_id].append(r.family)
    assert got == want


def test_notices_of_other_licences_are_unknown(documents):
    """Also if the sample of ordinary text holds such notices."""
    others = ["This software is provided 'as-is', without any express or implied warranty.",
              "Distributed under the terms of the Academic Free License, version 3.0."]
    classifier = licenses.train(documents([(i, f"{prose(i, 80)}\n{others[i % 2]}") for i in range(100)]))
    rows = [(0, others[0]), (1, others[1]), (2, f"{prose(200, 100)} {others[0]} {prose(201, 100)}"), (3, prose(202, 200))]
    assert {r.doc_id: r.family for r in licenses.notices(documents(rows), classifier).collect()} == dict.fromkeys((0, 1, 2), "unknown")


def test_a_repeated_word_is_no_notice(documents):
    classifier = licenses.train(documents([(i, prose(i, 80)) for i in range(100)]))
    rows = [(i, f"{word} " * 100) for i, word in enumerate(["software", "mit", "version", "the", "under"])]
    assert licenses.notices(documents(rows), classifier).count() == 0


def test_unlike_notices_are_unknown():
    assert licenses.likeness(b"Licensed under the Foo Bar License of the Town.", "apache") < licenses.MIN_LIKENESS
    assert licenses.likeness(b"released UNDER the MIT license", "mit") == 1


def test_no_rows(documents):
    assert licenses.notices(documents([]), licenses.train(documents([]))).count() == 0
