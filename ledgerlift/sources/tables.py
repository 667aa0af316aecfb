"""Read the named tables of a landing folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlift.session import use_utc


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one landed table (``<folder>/<name>.parquet``) in full.

    The read is lazy: Catalyst prunes columns and pushes filters into the
    parquet scan for whatever the caller later selects.
    """
    use_utc(spark)
    return spark.read.parquet(table_path(folder, name))


def read_tables(spark: SparkSession, folder: str, names: list[str]) -> dict[str, DataFrame]:
    """Read several landed tables at once, keyed by name."""
    return {name: read_table(spark, folder, name) for name in names}
