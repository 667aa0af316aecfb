"""Counting and bounds aggregates used by extract planning and gates.

All are global or keyed aggregates with map-side partial aggregation, so
the shuffle carries one partial row per task (or per key), never raw rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, functions as F, types as T


def count_rows(df: DataFrame, key: str | None, label: str) -> DataFrame:
    """One row: all rows, and rows with a non-NULL key (not distinct)."""
    key_count = F.count(F.col(key)) if key else F.count(F.lit(1))
    return df.agg(F.count(F.lit(1)).alias("row_count"), key_count.alias("key_count")).select(
        F.lit(label).alias("table_name"), "row_count", "key_count"
    )


def timestamp_bounds(df: DataFrame, column: str, label: str) -> DataFrame:
    """One row: min and max of a timestamp column and its NULL count."""
    c = F.col(column)
    return df.agg(
        F.min(c).alias("min_ts"), F.max(c).alias("max_ts"), F.count_if(c.isNull()).alias("null_rows")
    ).select(F.lit(label).alias("table_name"), "min_ts", "max_ts", "null_rows")


def count_distinct_by_run(df: DataFrame, run_column: str, key: str, name: str) -> DataFrame:
    """Rows and exact distinct non-NULL keys per run id (NULL run included)."""
    return df.groupBy(run_column).agg(F.count(F.lit(1)).alias("rows"), F.count_distinct(F.col(key)).alias(name))


def profile_table(df: DataFrame, label: str) -> DataFrame:
    """Rows, top-level columns, UTF-8 bytes of all string values, stamp presence."""
    strings = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    size = sum((F.coalesce(F.octet_length(F.col(c)), F.lit(0)).cast("long") for c in strings), F.lit(0).cast("long"))
    return df.agg(F.count(F.lit(1)).alias("row_count"), F.sum(size).alias("string_bytes")).select(
        F.lit(label).alias("table_name"),
        "row_count",
        F.lit(len(df.columns)).cast("int").alias("column_count"),
        F.coalesce(F.col("string_bytes"), F.lit(0)).cast("long").alias("string_bytes"),
        F.lit("creation_timestamp" in df.columns).alias("has_creation_timestamp"),
    )


def union_all(frames: Sequence[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
