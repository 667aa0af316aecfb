"""Importance resampling against counting words by regular expression."""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter

import pytest

from ledgerlift.llm import resampling

A_TO_Z = {c: c + 32 for c in range(65, 91)}


def plain_features(text: str | None, longest: int) -> list[bytes]:
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(A_TO_Z))
    return [" ".join(words[i : i + k]).encode() for k in range(1, longest + 1) for i in range(len(words) - k + 1)]


def plain_resample(docs: list, target: list, percent: int, least: int, longest: int, buckets: int) -> list[tuple]:
    def count(texts: list) -> Counter:
        return Counter(zlib.crc32(f) % buckets for t in texts for f in plain_features(t, longest))

    s, t = count([text for _, text in docs]), count(target)
    total_s, total_t = sum(s.values()), sum(t.values())
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (total_s + buckets) / ((s[b] + 1) * (total_t + buckets))))
    rows = []
    for key, text in docs:
        gains = [gain(zlib.crc32(f) % buckets) for f in plain_features(text, longest)]
        weight = sum(gains) // len(gains) if gains else 0
        h = int(hashlib.sha256(f"2024:{key}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        rows.append((key, len(plain_features(text, 1)), len(gains), weight, score))
    enough = sorted((r for r in rows if r[1] >= least), key=lambda r: (-r[4], r[0]))
    rank = {r[0]: i + 1 for i, r in enumerate(enough[: len(enough) * percent // 100])}
    return [(*r, rank.get(r[0])) for r in rows]


@pytest.mark.parametrize("longest", [1, 3])
def test_equals_a_plain_count(spark, monkeypatch, longest):
    monkeypatch.setattr(resampling, "STRETCH", 40)
    texts = ["The cat, the CAT; a dog-house 42", "", None, "Äpfel und ÉTÉ été…  ñ", "x" * 100, "...", "one two\x00three\x7ffour\x80five"]
    docs = [(i, " ".join(filter(None, (texts[i % 7], texts[i % 5], f"word{i % 11} and word{i % 3}"))) if i % 7 else texts[i % 3]) for i in range(120)]
    target = ["The cat and word3", "dog house", None]
    got = resampling.resample(
        spark.createDataFrame(docs, "doc_id long, text string").repartition(3),
        spark.createDataFrame([(t,) for t in target], "text string"),
        percent=30, least_words=6, longest=longest, buckets=50,
    )
    assert got.columns == ["doc_id", "n_words", "n_features", "weight", "score", "rank"]
    assert sorted(map(tuple, got.collect())) == sorted(plain_resample(docs, target, 30, 6, longest, 50))


def test_runs_across_stretches_equal_those_of_the_whole(monkeypatch):
    text = b"Aa bb, c dd eeeeeeeee f g!! hh i"
    whole = Counter(h for hashes in resampling.run_hashes(text, 4) for h in hashes)
    for stretch in range(1, 12):
        monkeypatch.setattr(resampling, "STRETCH", stretch)
        assert Counter(h for hashes in resampling.run_hashes(text, 4) for h in hashes) == whole


def test_odd_rows(spark):
    words = " ".join(["same"] * 25)
    docs = spark.createDataFrame([(1, words, 0, "a"), (1, words, 1, "b"), (None, words, 2, "c"), (None, None, 3, None), (2, "very long " * 200_000, 4, "")], "doc_id long, text string, row int, id string")
    target = docs.select("text").limit(1)
    got = resampling.resample(docs, target, percent=100).collect()
    assert sorted(r.rank for r in got if r["rank"]) == [1, 2, 3, 4]
    assert [(r.doc_id, r.weight, r["rank"]) for r in got if r.n_words == 0] == [(None, 0, None)]
    assert resampling.resample(docs.limit(0), target).collect() == []
    assert len(resampling.resample(docs, target.limit(0)).collect()) == 5
