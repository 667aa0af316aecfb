"""Benchmark items in documents against a plain comparison of shingle sets."""

from __future__ import annotations

import random
import re

from ledgerlift.llm import decontamination
from ledgerlift.llm.decontamination import find_items, without_items


def shingle_set(text, width=5):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + width]) for i in range(len(words) - width + 1)} or ({tuple(words)} if words else set())


def made_up(seed=3):
    """Random words made up for the test, with whole, cut, scattered and changed items inside long texts."""
    draw = random.Random(seed)
    words = lambda n: ["".join(draw.choices("abcde", k=5)) for _ in range(n)]
    items = [words(n) for n in (1, 3, 5, 6, 9, 17, 40, 40, 41, 90, 300)]
    texts = [None, "", " ".join(items[0]), " ".join(items[1]).upper()]
    for item in items * 4:
        own = item[: draw.choice([len(item), len(item) * 9 // 10, len(item) // 2])]
        middle = draw.randrange(len(own) + 1)
        gap = words(draw.choice([0, 0, 50]))
        texts.append(" ".join(words(draw.choice([0, 30, 9000])) + own[:middle] + gap + own[middle:] + words(20)))
    return list(enumerate(texts)), [(100 + i, " ".join(t)) for i, t in enumerate(items)] + [(99, None), (98, "")]


def test_equals_plain_containment(spark, monkeypatch):
    documents, items = made_up()
    wanted = set()
    for d, text in documents:
        own = shingle_set(text)
        for i, item in items:
            n = shingle_set(item)
            if n and 100 * len(n & own) >= 80 * len(n):
                wanted.add((d, i, len(n), len(n & own) / len(n)))
    assert len(wanted) > 15
    docs = spark.createDataFrame([(*r, 5) for r in documents], "doc_id long, text string, item int").repartition(3)
    tests = spark.createDataFrame([(*r, "q") for r in items], "item_id long, text string, id string")
    assert {tuple(r) for r in find_items(docs, tests).collect()} == wanted
    clean = without_items(docs, tests)
    assert clean.columns == docs.columns
    assert {r.doc_id for r in clean.collect()} == {d for d, _ in documents} - {w[0] for w in wanted}
    monkeypatch.setattr(decontamination, "BLOCK_SHINGLES", 50)  # items in several blocks
    assert {tuple(r) for r in find_items(docs, tests).collect()} == wanted


def test_empty_tables(spark):
    some = spark.createDataFrame([(1, "a b c d e f g")], "doc_id long, text string")
    items = some.withColumnRenamed("doc_id", "item_id")
    assert find_items(some.limit(0), items).collect() == []
    assert find_items(some, items.limit(0)).collect() == []
    assert without_items(some, items.limit(0)).count() == 1
