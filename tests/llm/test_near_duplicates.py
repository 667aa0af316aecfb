"""Near-duplicate groups against all pairs compared one by one."""

from __future__ import annotations

import random
import re

import pytest

from ledgerlift.llm import near_duplicates as nd

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def expected(rows, width, percent):
    sets = {}
    for doc, text in rows:
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[doc] = {tuple(words[i : i + width]) for i in range(len(words) - width + 1)} or ({tuple(words)} if words else set())
    component = {doc: doc for doc in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            if a < b and sets[a] | sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                old, new = sorted((component[a], component[b]), reverse=True)
                component = {d: new if c == old else c for d, c in component.items()}
    return {(d, len(s), component[d], component[d] == d) for d, s in sets.items()}


def varied_texts(seed):
    """Texts made up for the test: bases, exact copies, copies with some words changed, and odd ones."""
    draw = random.Random(seed)
    word = lambda: "".join(draw.choices("abcdeé", k=draw.randint(2, 6)))
    texts = [None, "", " \t\n", "One", "one", "ONE two", "one two", "É", "é", "x" * 300_000]
    for _ in range(25):
        base = [word() for _ in range(draw.choice([4, 12, 60, 300]))]
        texts.append(" ".join(base))
        for _ in range(draw.randint(0, 8)):
            share = draw.choice([0, 0.02, 0.05, 0.1])
            texts.append("\n".join(word() if draw.random() < share else w for w in base))
    draw.shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize("width,percent", [(2, 80), (5, 80)])
def test_equals_all_pairs(spark, width, percent):
    rows = varied_texts(width)
    docs = spark.createDataFrame([(d, t, d * 7, "x") for d, t in rows], "doc_id long, text string, n_shingles long, bucket string")
    got = nd.near_duplicates(docs, width, percent)
    assert got.columns == ["doc_id", "n_shingles", "component_id", "kept"]
    assert {tuple(r) for r in got.collect()} == expected(rows, width, percent)


def test_small_blocks_lose_no_link(spark, monkeypatch):
    """Groups cut into blocks of a few members give the same components."""
    monkeypatch.setattr(nd, "BUCKET_BLOCK", 3)
    monkeypatch.setattr(nd, "GROUP_BLOCK", 3)
    rows = varied_texts(9)
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert {tuple(r) for r in nd.near_duplicates(docs, 2).collect()} == expected(rows, 2, 80)


def test_repeated_rows_missing_ids_and_empty_table(spark):
    same = "a b c d e f g"
    docs = spark.createDataFrame([(4, same), (4, same), (9, same), (None, same), (4, "other words here")], "doc_id long, text string")
    got = sorted(map(tuple, nd.near_duplicates(docs, 2).collect()), key=str)
    assert got == [(4, 2, 4, True), (4, 6, 4, True), (4, 6, 4, True), (9, 6, 4, False), (None, 6, None, True)]
    assert nd.near_duplicates(docs.limit(0)).collect() == []
