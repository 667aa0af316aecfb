"""Layer tables of one migration: raw, staging, migration and control.

A ``Layers`` object roots every table of a run under one shared folder,
so jobs can replace or append tables and later jobs can read them back.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from ledgerlift.session import run_folder, tables_root
from ledgerlift.sinks.files import replace_part, write_and_read


@dataclass(frozen=True)
class Layers:
    spark: SparkSession
    root: str

    @classmethod
    def fresh(cls, spark: SparkSession, job: str) -> "Layers":
        return cls(spark, run_folder(spark, job))

    @classmethod
    def of_run(cls, spark: SparkSession, run_id: str) -> "Layers":
        """The tables that all jobs of a migration run share, also from one application to the next."""
        return cls(spark, f"{tables_root(spark)}/run-{run_id}")

    def path(self, layer: str, table: str) -> str:
        return f"{self.root}/{layer}/{table}"

    def replace(self, df: DataFrame, layer: str, table: str, partition_by: Sequence[str] = ()) -> DataFrame:
        """Overwrite a table and return it as stored."""
        return write_and_read(df, self.path(layer, table), "overwrite", partition_by)

    def replace_part(self, df: DataFrame, layer: str, table: str, part: Mapping[str, str]) -> DataFrame:
        """Overwrite one partition of a table and return that partition; without rows it ends up empty."""
        return replace_part(df, self.path(layer, table), part)

    def append(self, df: DataFrame, layer: str, table: str, partition_by: Sequence[str] = ()) -> DataFrame:
        """Append rows to a table and return the whole table as stored."""
        return write_and_read(df, self.path(layer, table), "append", partition_by)

    def read(self, layer: str, table: str) -> DataFrame:
        return self.spark.read.parquet(self.path(layer, table))
