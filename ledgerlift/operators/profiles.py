"""Column profiles that are stored per drop and combined without the rows.

A profile holds counts, bounds and two sketches of every column: HyperLogLog for
the number of distinct values and KLL for quantiles.  Merging the profiles of all
drops equals profiling all their rows within the sketches' errors.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, functions as F

# Standard error of distinct counts 0.8 %, of a quantile's rank about 0.3 %.
DISTINCT_LOG2 = 14
QUANTILE_SIZE = 1000


def profile_by_drop(df: DataFrame, drop: Column, columns: Sequence[str]) -> DataFrame:
    """One row for each drop and column: ``drop, column_name``, counts, bounds and sketches of its doubles."""
    # Adding zero turns minus zero into zero, which is the same value.
    value = F.col("value.value")
    values = F.array(*[F.struct(F.lit(c).alias("name"), (F.col(c).cast("double") + F.lit(0.0)).alias("value")) for c in columns])
    return (
        df.select(drop.alias("drop"), F.explode(values).alias("value"))
        .groupBy("drop", F.col("value.name").alias("column_name"))
        .agg(
            F.count("*").alias("rows"),
            F.count_if(value.isNull()).alias("nulls"),
            F.min(value).alias("minimum"),
            F.max(value).alias("maximum"),
            F.hll_sketch_agg(value.cast("string"), DISTINCT_LOG2).alias("distinct_sketch"),
            F.kll_sketch_agg_double(F.when(F.isnan(value), float("inf")).otherwise(value), QUANTILE_SIZE).alias("quantile_sketch"),
        )
    )


def combined(profiles: DataFrame, quantiles: Sequence[float] = (0.25, 0.5, 0.75)) -> DataFrame:
    """The profile of all drops together, from their stored profiles alone.

    NaN counts as the greatest value; sketches hold it as infinity, so quantiles
    don't tell the two apart in a column that has both.  Columns without values
    have no bounds or quantiles and no distinct values.
    """
    merged = profiles.groupBy("column_name").agg(
        *[F.sum(c).alias(c) for c in ("rows", "nulls")],
        F.min("minimum").alias("minimum"),
        F.max("maximum").alias("maximum"),
        F.hll_sketch_estimate(F.hll_union_agg("distinct_sketch")).alias("distinct_values"),
        F.kll_merge_agg_double("quantile_sketch").alias("_sketch"),
    )

    def quantile(q: float) -> Column:
        at = F.kll_sketch_get_quantile_double("_sketch", F.lit(q))
        as_stored = F.when((at == float("inf")) & F.isnan("maximum"), float("nan")).otherwise(at)
        return F.when(F.col("rows") > F.col("nulls"), as_stored)

    return merged.select(
        "column_name", "rows", "nulls", "minimum", "maximum", "distinct_values",
        *[quantile(q).alias(f"p{round(100 * q)}") for q in quantiles],
    )
