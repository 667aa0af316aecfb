"""Table writes of a migration: history, evolving append, landing, manifest.

All are plain parquet layouts that need no table-format jars: partition
overwrite replaces exactly one partition, and an evolving append lets readers
see the union of all columns.
"""

from __future__ import annotations

import hashlib
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from ledgerlift.sinks.files import replace_part, write_and_read

# Keeps all that a timestamp holds; the default text stops at milliseconds.
MICROSECONDS = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"


def history_snapshot(df: DataFrame, path: str, run_id: str, run_column: str = "snapshot_run") -> DataFrame:
    """Copy all rows into the history table under ``run_id``; return that partition.

    Only the run's partition is replaced, so a rerun leaves one copy and the
    partitions of other runs are untouched.  The first run creates the table.
    """
    return replace_part(df, path, {run_column: run_id})


def land_partitioned(df: DataFrame, path: str, cob_date: str, source_system: str, entity: str) -> DataFrame:
    """Land an extract under (close-of-business date, source system, entity).

    Rerunning replaces only this partition.  Returns the partition as read back.
    """
    part = {"cob_date": cob_date, "source_system": source_system, "entity": entity}
    return replace_part(df, path, part).withColumn("cob_date", F.col("cob_date").cast("date"))


def file_system(spark: SparkSession, path: str):
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()), p


def append_evolving(df: DataFrame, path: str) -> DataFrame:
    """Append a batch whose columns may be new; readers see the union of columns.

    Existing columns keep their order and new columns follow; rows written
    before a column existed read it as NULL.
    """
    spark = df.sparkSession
    fs, p = file_system(spark, path)
    before: list[str] = []
    if fs.exists(p):
        before = spark.read.option("mergeSchema", "true").parquet(path).columns
    df.write.mode("append").parquet(path)
    merged = spark.read.option("mergeSchema", "true").parquet(path)
    order = before + [c for c in df.columns if c not in before]
    return merged.select(*order)


# Whole-number types, each of which holds all values of those before it.
WHOLE = ("tinyint", "smallint", "int", "bigint")


def wider_type(a: str, b: str) -> str:
    """The narrowest type that keeps every value of two column types, as text if need be."""
    if a == b or "void" in (a, b):
        return b if a == "void" else a
    if a in WHOLE and b in WHOLE:
        return max(a, b, key=WHOLE.index)
    return "double" if {a, b} == {"float", "double"} else "string"


def read_widened(spark: SparkSession, path: str) -> DataFrame:
    """A table of ``append_widening``: all rows, each column in the type recorded last."""
    recorded = spark.read.parquet(f"{path}/_schemas").orderBy(F.desc("version")).first()["columns"]
    frames = []
    for row in spark.read.parquet(f"{path}/_schemas").select("stored").distinct().collect():  # a row for each set of types
        part = spark.read.schema(row["stored"]).parquet(f"{path}/types={hashlib.sha256(row['stored'].encode()).hexdigest()[:16]}")
        present = set(part.columns)
        frames.append(part.select(*[(F.col(c["name"]) if c["name"] in present else F.lit(None)).cast(c["type"]).alias(c["name"]) for c in recorded]))
    return reduce(DataFrame.unionByName, frames)


def append_widening(df: DataFrame, path: str) -> DataFrame:
    """Append a batch whose columns may be new or of other types than before; return the whole table.

    Batches with the same columns and types share a folder and are never
    rewritten.  Next to them lies a record of the table's columns, each with the
    narrowest type that holds all values so far.
    """
    spark = df.sparkSession
    fs, record = file_system(spark, f"{path}/_schemas")
    version, columns = 0, {}
    if fs.exists(record):
        last = spark.read.parquet(f"{path}/_schemas").orderBy(F.desc("version")).first()
        version, columns = last["version"] + 1, {c["name"]: c["type"] for c in last["columns"]}
    for name, of_batch in df.dtypes:
        columns[name] = wider_type(columns.get(name, of_batch), of_batch)
    stored = ", ".join(f"`{name}` {kind}" for name, kind in df.dtypes)
    df.write.mode("append").parquet(f"{path}/types={hashlib.sha256(stored.encode()).hexdigest()[:16]}")
    row = (version, [{"name": n, "type": t} for n, t in columns.items()], stored)
    spark.createDataFrame([row], "version int, columns array<struct<name:string,type:string>>, stored string").write.mode("append").parquet(f"{path}/_schemas")
    return read_widened(spark, path)


def manifest(df: DataFrame, table_name: str) -> DataFrame:
    """Row count and an order-independent checksum of a table.

    Each row is serialised with explicit NULLs (so NULL differs from ''),
    hashed with SHA-256, and the first 15 hex digits (60 bits) are summed as
    a decimal: the sum ignores row order and partitioning, counts repeated
    rows each time, and changes when any value changes.
    """
    exact = {"ignoreNullFields": "false", "timestampFormat": MICROSECONDS + "XXX", "timestampNTZFormat": MICROSECONDS}
    row_text = F.to_json(F.struct(*[F.col(c) for c in df.columns]), exact)
    prefix = F.conv(F.substring(F.sha2(row_text, 256), 1, 15), 16, 10).cast(T.DecimalType(20, 0))
    return df.agg(F.count(F.lit(1)).alias("row_count"), F.sum(prefix).cast(T.DecimalType(38, 0)).alias("checksum")).select(
        F.lit(table_name).alias("table_name"), "row_count", F.coalesce("checksum", F.lit(0).cast(T.DecimalType(38, 0))).alias("checksum")
    )


def land_with_manifest(tables: Mapping[str, DataFrame], path: str) -> DataFrame:
    """Store each table in a folder of its name below ``path``, with a manifest beside them; return the manifest.

    Counts and checksums are those of the stored rows, so whoever takes the drop
    can tell whether it is still whole.
    """
    rows = [manifest(write_and_read(df, f"{path}/{name}"), name) for name, df in tables.items()]
    return write_and_read(reduce(DataFrame.unionByName, rows), f"{path}/_manifest")
