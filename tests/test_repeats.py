"""Repeated rows are dropped by all columns, although only the needed ones are moved."""

from __future__ import annotations

from collections import Counter
from itertools import product

from ledgerlift.operators.conform import dedupe_rows
from ledgerlift.plans import arrived, raw


def shuffled_by(df) -> str:
    """The lines of the plan that say by which columns rows are dealt."""
    return "\n".join(x for x in df._jdf.queryExecution().executedPlan().toString().splitlines() if "hashpartitioning" in x)


def test_kept_columns_are_those_of_distinct_whole_rows(spark):
    # Texts made up to look alike once they are joined, NULLs and lengths included.
    texts = [None, "", "a", "-", "1:a", "a1:a"]
    rows = [("k", *t, n) for *t, n in product(texts, texts, texts, (None, 1))]
    rows += rows[::3] + [(None, "a", None, None, 1)] * 2 + [(None, None, "a", None, 1)]
    df = spark.createDataFrame(rows, "key string, a string, b string, c string, n int")
    for kept in (["key"], ["b", "key"], ["n"], df.columns):
        got = dedupe_rows(df, *kept)
        assert got.columns == kept
        assert Counter(map(tuple, got.collect())) == Counter(map(tuple, df.distinct().select(*kept).collect()))
    assert dedupe_rows(df.limit(0), "key").collect() == []


def test_reconciling_transfers_moves_only_what_it_compares(spark, small_folder):
    dealt = shuffled_by(arrived.recon_replayed_transfers(spark, small_folder))
    assert "client_batch_id" in dealt and "batch_details" not in dealt


def test_ordering_transfers_moves_only_what_it_orders_by(spark, small_folder, monkeypatch):
    ranked, rank = [], raw.rank_within
    monkeypatch.setattr(raw, "rank_within", lambda df, *more: ranked.append(df) or rank(df, *more))
    raw.order_postings(spark, small_folder)
    dealt = shuffled_by(ranked[0])
    assert "transaction_id" in dealt and "batch_details" not in dealt
