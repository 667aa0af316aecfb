"""Cutover checks: quarantine rules and the daily three-way comparison."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, functions as F

# Currencies a migrated account may hold.
ALLOWED_CURRENCIES = ("VND", "USD", "EUR", "JPY")


def quarantine(df: DataFrame, currencies: Sequence[str] = ALLOWED_CURRENCIES) -> DataFrame:
    """Add disposition ('excluded', 'quarantined', 'kept') and reasons; rows stay whole.

    Closed accounts (status trimmed and upper-cased is CLOSED) are excluded.
    Other rows collect 'currency' when the currency is not exactly one of the
    allowed codes (NULL fails) and 'status' when the status is NULL.
    """
    closed = F.coalesce(F.upper(F.trim(F.col("status"))) == "CLOSED", F.lit(False))
    bad_currency = ~F.coalesce(F.col("permitted_denominations").isin(*currencies), F.lit(False))
    reasons = F.array_compact(F.array(F.when(bad_currency, F.lit("currency")), F.when(F.col("status").isNull(), F.lit("status"))))
    empty = F.array().cast("array<string>")
    return df.withColumns(
        {
            "disposition": F.when(closed, "excluded").when(F.size(reasons) > 0, "quarantined").otherwise("kept"),
            "reasons": F.when(closed, empty).otherwise(reasons.cast("array<string>")),
        }
    )


def three_way(legacy: DataFrame, core: DataFrame, warehouse: DataFrame, threshold: float) -> DataFrame:
    """Per day and entity: keys on each side, legacy keys that both others hold, and the verdict.

    Every side has ``entity`` and ``key``, the warehouse also ``day``, as it is
    archived daily.  Rows without a key don't count and repeated keys count
    once.  The sides are tagged and grouped by key, so none is joined to another.
    """
    def tag(df: DataFrame, side: str) -> DataFrame:
        day = F.col("day") if side == "warehouse" else F.lit(None).cast(warehouse.schema["day"].dataType)
        return df.filter(F.col("key").isNotNull()).select("entity", "key", F.lit(side).alias("side"), day.alias("day"))

    tagged = tag(legacy, "legacy").unionByName(tag(core, "core")).unionByName(tag(warehouse, "warehouse"))
    keys = tagged.groupBy("entity", "key").agg(
        F.bool_or(F.col("side") == "legacy").alias("in_legacy"),
        F.bool_or(F.col("side") == "core").alias("in_core"),
        F.collect_set("day").alias("days"),
    )
    totals = keys.groupBy("entity").agg(F.count_if("in_legacy").alias("legacy_keys"), F.count_if("in_core").alias("core_keys"))
    held = keys.select("entity", "in_legacy", "in_core", F.explode("days").alias("day"))
    per_day = held.groupBy("day", "entity").agg(
        F.count("*").alias("warehouse_keys"), F.count_if(F.col("in_legacy") & F.col("in_core")).alias("matched_keys")
    )
    ratio: Column = F.when(F.col("legacy_keys") > 0, F.col("matched_keys") / F.col("legacy_keys")).otherwise(F.lit(0.0))
    return per_day.join(totals, "entity").select(
        "day", "entity", "legacy_keys", "core_keys", "warehouse_keys", "matched_keys",
        ratio.alias("match_ratio"),
        F.when(ratio >= threshold, "go").otherwise("no-go").alias("verdict"),
    )
