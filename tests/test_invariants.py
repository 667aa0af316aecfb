"""Invariants: partition count never changes results, splits conserve rows, reruns agree."""

from __future__ import annotations

import os

import pytest

from ledgerlift.plans import keys, loading, quality, raw


def _multiset(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.mark.parametrize(
    "job", [quality.dq_evaluate, keys.nest_map, loading.batch_resources, raw.order_postings, quality.promote_customer]
)
def test_results_do_not_depend_on_partition_count(spark, odd_folder, job):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = _multiset(job(spark, odd_folder))
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        many = _multiset(job(spark, odd_folder))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert one == many


def test_splits_conserve_rows(spark, odd_folder):
    accounts = spark.read.parquet(os.path.join(odd_folder, "legacy_account.parquet")).count()
    split = keys.split_orphans_by_array(spark, odd_folder)
    assert split.count() == accounts
    evaluated = quality.dq_evaluate(spark, odd_folder)
    assert quality.dq_gate(spark, odd_folder).count() + evaluated.filter("outcome = 'Failed'").count() == evaluated.count()


def test_rerun_changes_nothing(spark, odd_folder):
    assert _multiset(quality.promote_customer(spark, odd_folder)) == _multiset(quality.promote_customer(spark, odd_folder))
    assert _multiset(loading.customer_load_messages(spark, odd_folder)) == _multiset(
        loading.customer_load_messages(spark, odd_folder)
    )
