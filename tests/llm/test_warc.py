"""WARC files read back, duplicates resolved, and the merged index in order; pages are made up for the test."""

from __future__ import annotations

import base64
import hashlib
from datetime import datetime, timezone

from hypothesis import given, settings, strategies as st

from ledgerlift.llm.loser_tree import merge_runs
from ledgerlift.llm.warc import capture_index, url_key, write_archives


@settings(deadline=None)
@given(st.lists(st.lists(st.integers(0, 20)), max_size=9))
def test_merging_equals_sorting(runs):
    tagged = [sorted((x, i) for x in run) for i, run in enumerate(runs)]
    assert list(merge_runs(tagged)) == sorted(x for run in tagged for x in run)


def test_url_keys():
    assert url_key("https://www.Example.org:443/a?b=1#c") == "org,example)/a?b=1"
    assert url_key("http://u@m.example.org:8080") == "org,example,m:8080)/"
    assert url_key("") == ")/"


def test_pages_come_back_in_order(spark):
    at = datetime(2026, 3, 1, tzinfo=timezone.utc)
    texts = [None, "", "<p>é𝄞\r\n\r\n</p>", "same", "same", "same", "x" * 3_000_000] + [f"page {i % 40}" for i in range(90)]
    rows = [(i, None if i == 9 else f"http://h{i % 3}.example.org/{i % 5} x\r\ny", t, at, "z") for i, t in enumerate(texts)]
    rows += [(None, "http://a.example.org", "same", at, "z"), (3, "http://h0.example.org", "other", at, "z")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, captured_at timestamp, run string").repartition(6)
    got = capture_index(write_archives(pages)).collect()
    assert [r.url_key for r in got] == sorted(r.url_key for r in got)
    largest = {}
    for i, _, t, *_ in rows:
        if i is not None:
            largest[t or ""] = max(i, largest.get(t or "", i))
    want = []
    for i, _, t, *_ in rows:
        raw, stored = (t or "").encode(), i is None or largest[t or ""] == i
        digest = base64.b32encode(hashlib.sha1(raw).digest()).decode()
        want.append((i, len(raw), digest, "response" if stored else "revisit", None if stored else largest[t or ""]))
    assert sorted(((r.id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in got), key=str) == sorted(want, key=str)
    small = capture_index(write_archives(pages, least_bytes=5)).collect()
    assert all(r.record_type == "response" for r in small if r.payload_bytes < 5)
    assert capture_index(write_archives(pages.limit(0))).collect() == []
