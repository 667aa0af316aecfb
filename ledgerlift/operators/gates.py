"""Success-ratio gates between pipeline stages.

A gate compares an upstream total with the part that made it downstream.
``ratio = good / up`` (0 when nothing came in), status 'ok' when something
came in and the ratio reaches the threshold, ``records_ok`` is the upstream
total and ``records_error`` the shortfall ``up - good``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from ledgerlift.operators.keys import distinct_keys

GATE_COLUMNS = ("global_migration_id", "stage", "entity", "status", "records_ok", "records_error", "ratio")


def gate_row(counts: DataFrame, run_id: str, stage: str, entity: str, threshold: float) -> DataFrame:
    """Turn a one-row frame with ``up`` and ``good`` into a gate row."""
    up, good = F.col("up").cast("long"), F.col("good").cast("long")
    ratio = F.when(up > 0, good.cast("double") / up.cast("double")).otherwise(F.lit(0.0))
    return counts.select(
        F.lit(run_id).alias("global_migration_id"),
        F.lit(stage).alias("stage"),
        F.lit(entity).alias("entity"),
        F.when((up > 0) & (ratio >= F.lit(threshold)), F.lit("ok")).otherwise(F.lit("error")).alias("status"),
        up.alias("records_ok"),
        (up - good).alias("records_error"),
        ratio.alias("ratio"),
    )


def count_pair(upstream: DataFrame, up_key: str, downstream: DataFrame, down_key: str) -> DataFrame:
    """One row: non-NULL keys upstream (``up``) and downstream (``good``).

    Both sides are tagged and unioned so one aggregate counts them together.
    """
    tagged = upstream.select(F.lit(1).alias("_side"), F.col(up_key).isNotNull().alias("_present")).unionByName(
        downstream.select(F.lit(2).alias("_side"), F.col(down_key).isNotNull().alias("_present"))
    )
    return tagged.agg(
        F.count_if((F.col("_side") == 1) & F.col("_present")).alias("up"),
        F.count_if((F.col("_side") == 2) & F.col("_present")).alias("good"),
    )


def reached_rows(staged: DataFrame, key: str, migrated: DataFrame, migrated_key: str) -> DataFrame:
    """One row: staged rows, and staged rows whose key reached the migration table."""
    keys = distinct_keys(migrated, migrated_key, "_mk").withColumn("_hit", F.lit(True))
    joined = staged.select(F.col(key).alias("_k")).join(keys, F.col("_k") == F.col("_mk"), "left")
    return joined.agg(F.count(F.lit(1)).alias("up"), F.count_if(F.col("_hit").isNotNull()).alias("good"))


def key_coverage(staged: DataFrame, key: str, migrated: DataFrame, migrated_key: str) -> DataFrame:
    """One row: distinct staged keys, and those found among migrated keys."""
    keys = distinct_keys(staged, key, "_k")
    found = distinct_keys(migrated, migrated_key, "_mk").withColumn("_hit", F.lit(True))
    joined = keys.join(found, F.col("_k") == F.col("_mk"), "left")
    return joined.agg(F.count(F.lit(1)).alias("up"), F.count_if(F.col("_hit").isNotNull()).alias("good"))
