"""Secret spans against Python's regular expressions; the strings are made up for the test."""

from __future__ import annotations

import re

import pytest

from ledgerlift.llm.secrets import RULES, find_secrets, may_be_candidate, postings
from ledgerlift.llm.trigrams import ANY, trigram_query

TEXTS = [
    None,
    "",
    "password=abc123x",
    "é𝄞 PassWord : 'hunter22' and token==abcdef, api_key=\"zzzzzz\" apikey=short",
    "password: token: abcdefg",
    "secret=12345",
    "AKIA" + "A1" * 8 + " AKIASHORT AKIAAKIA" + "B" * 20,
    "deadbeef" * 3 + "g" + "0123456789abcdef" * 4 + " token=" + "0f" * 20,
    "-----BEGIN RSA PRIVATE KEY-----\nMII",
    "eyJhbGciOiJI.eyJzdWIiOiIx.c2lnbmF0dXJl",
    ("plain words \n" * 20_000) + "passwd = 'a/b+c==' " * 300,
]


def plain(text):
    spans = []
    for number, rule in enumerate(RULES):
        for m in re.finditer(rule.pattern, text or "", re.I if rule.any_case else 0):
            if len(m[rule.group]) >= rule.least:
                spans.append((m.start(), number, m.end()))
    return [(RULES[n].kind, a, b) for a, n, b in sorted(spans)]


def test_spans_equal_plain_search(spark):
    rows = [(i, t, ["x"]) for i, t in enumerate(TEXTS)] + [(None, "token=abcdef", None), (2, "nothing", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, rules array<string>")
    got = sorted(((r.doc_id, [tuple(s) for s in r.spans]) for r in find_secrets(docs).collect()), key=str)
    assert got == sorted(((i, plain(t)) for i, t, _ in rows), key=str)
    assert sum(len(s) for _, s in got) > 300
    assert find_secrets(docs.limit(0)).collect() == []


def test_only_texts_that_may_hold_a_secret_are_moved(spark):
    plain_texts = ["spoken words", "the pass was taken", "", "broken keys"] * 2
    holding = ["Token=abcdef", "my PASSWORD: hunter22"]
    texts = spark.createDataFrame(list(enumerate(plain_texts + holding)), "id long, text string")
    index = postings(texts, sorted({t for rule in RULES for trigrams in trigram_query(rule.pattern) for t in trigrams}))
    assert {r.text for r in texts.filter(may_be_candidate(index, RULES)).collect()} == set(holding)
    found = find_secrets(texts.withColumnRenamed("id", "doc_id"))
    assert "CASE WHEN exists(" in found._jdf.queryExecution().executedPlan().toString()
    assert {r.doc_id for r in found.collect() if r.spans} == {8, 9}


@pytest.mark.parametrize(
    "pattern,alternatives",
    [
        ("token", ["tok oke ken"]),
        ("AKIA[A-Z0-9]{16,}", ["aki kia"]),
        ("[0-9a-f]{24,}", [""]),
        ("api_?key", ["api pik ike key", "api pi_ i_k _ke key"]),
        ("(abc|xyz)+[:=]def", ["abc def", "xyz def"]),
        ("ab(c|d)?", [""]),
        (r"gh[ps]_\d*", ["ghp hp_", "ghs hs_"]),
        ("a.bcd|(?:efg)*", [""]),
    ],
)
def test_trigram_queries(pattern, alternatives):
    want = {frozenset(a.split()) for a in alternatives}
    got = trigram_query(pattern)
    if want == set(ANY):
        assert got == ANY
    else:
        assert all(any(w <= g for w in want) for g in got) and all(any(w <= g for g in got) for w in want)
