"""Register landed extract files (Parquet or CSV) as raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F


def read_landed(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read a landed folder; a file that cannot be parsed fails the read.

    CSV files carry a header and their column types are inferred, as a
    catalog crawler would; malformed CSV records raise instead of being
    counted as empty.  Corrupt Parquet files are never skipped.
    """
    spark.conf.set("spark.sql.files.ignoreCorruptFiles", "false")
    if fmt == "csv":
        return spark.read.option("header", "true").option("inferSchema", "true").option("mode", "FAILFAST").csv(path)
    return spark.read.format(fmt).load(path)


def register_landed(spark: SparkSession, path: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Register a landed folder under ``name`` with its read schema and return it."""
    df = read_landed(spark, path, fmt)
    df.createOrReplaceTempView(name)
    return spark.table(name)


def file_record_counts(df: DataFrame) -> DataFrame:
    """Parsed records per landed file (repeated rows count)."""
    return df.groupBy(F.col("_metadata.file_path").alias("file_path")).agg(F.count(F.lit(1)).alias("records"))
