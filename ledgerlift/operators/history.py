"""Values over time: the row valid at a moment, and unbroken stretches of days."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, functions as F


def valid_at(rows: DataFrame, key: str, at: str, versions: DataFrame, since: str, values: Sequence[str]) -> DataFrame:
    """Add ``values`` of the version of ``key`` valid at ``at``: the latest that begins no later.

    Versions that begin together are told apart by the greatest ``values`` in
    order.  Both sides have ``key``; NULLs find nothing.  The moments asked for
    are reduced to one of each, sorted among the versions and given the last
    version seen, so no range of rows is compared and a hot key stays one row a
    moment.
    """
    newest = F.struct(*[F.col(v).alias(f"v{i}") for i, v in enumerate(values)])
    starts = versions.groupBy(F.col(key).alias("_key"), F.col(since).alias("_at")).agg(F.max(newest).alias("_version"))
    asked = rows.select(F.col(key).alias("_key"), F.col(at).alias("_at")).dropna().distinct()
    timeline = starts.withColumn("_asked", F.lit(False)).unionByName(asked.withColumn("_asked", F.lit(True)), allowMissingColumns=True)
    so_far = Window.partitionBy("_key").orderBy("_at", "_asked").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    found = timeline.withColumn("_version", F.last("_version", ignorenulls=True).over(so_far)).filter("_asked").drop("_asked")
    joined = rows.join(found, (F.col(key) == F.col("_key")) & (F.col(at) == F.col("_at")), "left")
    return joined.select(*rows.columns, *[F.col(f"_version.v{i}").alias(v) for i, v in enumerate(values)])


def stretches(days: DataFrame, keys: Sequence[str], day: str, latest_within: str) -> DataFrame:
    """Unbroken stretches of days of each key: ``first_day, last_day, days`` and ``is_current``.

    ``is_current`` tells that a stretch reaches the latest day of any key with the
    same ``latest_within``.  Repeated days count once and rows with a NULL key not
    at all, though their days do for what is the latest.
    """
    latest = days.groupBy(latest_within).agg(F.max(day).alias("_latest"))
    seen = days.select(*keys, F.col(day).alias("_day")).dropna().distinct()
    # Days less their position are the same for all days of a stretch.
    position = F.row_number().over(Window.partitionBy(*keys).orderBy("_day"))
    runs = seen.withColumn("_run", F.date_sub("_day", position)).groupBy(*keys, "_run").agg(
        F.min("_day").alias("first_day"), F.max("_day").alias("last_day"), F.count("*").cast("int").alias("days")
    )
    return runs.join(latest, latest_within).select(
        *keys, "first_day", "last_day", "days", (F.col("last_day") == F.col("_latest")).alias("is_current")
    )


def on_day(history: DataFrame, day: str) -> DataFrame:
    """The keys present on one day, rebuilt from their stretches."""
    at = F.lit(day).cast("date")
    return history.filter(at.between(F.col("first_day"), F.col("last_day"))).drop("first_day", "last_day", "days", "is_current")
