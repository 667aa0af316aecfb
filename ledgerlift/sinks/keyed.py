"""A table kept current by key, of which an upsert rewrites only what it touches.

Rows lie in buckets by a hash of their key.  An upsert writes the buckets of the
arriving keys anew in a folder of its own and then records which folders now
make up the table.  Readers go by the last record, so a writer that fails leaves
the table as it was.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, SparkSession, functions as F, types as T

from ledgerlift.sinks.tables import file_system

RECORD = "version int, buckets int, schema string, folders map<int,string>"


@dataclass(frozen=True)
class KeyedTable:
    """The table at ``root`` with rows told apart by ``key``; one writer at a time.

    ``buckets`` counts for a new table only; give large tables more.  Folders that a later version no
    longer needs stay, for readers that began before it.
    """

    spark: SparkSession
    root: str
    key: str
    buckets: int = 32

    def _latest(self) -> Row | None:
        fs, path = file_system(self.spark, f"{self.root}/versions")
        return self.spark.read.schema(RECORD).parquet(f"{self.root}/versions").orderBy(F.desc("version")).first() if fs.exists(path) else None

    def _stored(self, version: Row, buckets: list[int]) -> DataFrame:
        schema = T.StructType.fromJson(json.loads(version["schema"]))
        paths = [f"{version['folders'][b]}/_bucket={b}" for b in buckets if b in version["folders"]]
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def _keyed(self, rows: DataFrame, buckets: int) -> DataFrame:
        """Add what rows are matched by, and their bucket; a row without a key only matches its like."""
        whole: Column = F.sha2(F.to_json(F.struct(*rows.columns), {"ignoreNullFields": "false"}), 256)
        match = F.coalesce(F.concat(F.lit("key "), F.col(self.key).cast("string")), F.concat(F.lit("row "), whole))
        return rows.withColumn("_match", match).withColumn("_bucket", F.pmod(F.xxhash64("_match"), F.lit(buckets)).cast("int"))

    def read(self) -> DataFrame:
        """The table as last recorded."""
        version = self._latest()
        if version is None:
            raise FileNotFoundError(f"no table at {self.root}")
        return self._stored(version, sorted(version["folders"]))

    def upsert(self, new: DataFrame) -> DataFrame:
        """Put ``new`` in place of all rows that share a key with it; return the whole table.

        All rows of ``new`` are kept, also those that repeat a key.  Doing the same
        upsert again changes nothing, and without rows the table stays as it is.
        """
        last = self._latest()
        buckets = last["buckets"] if last else self.buckets
        arriving = self._keyed(new, buckets)
        touched = [r["_bucket"] for r in arriving.select("_bucket").distinct().collect()]  # one row a bucket at most
        folders, rows = dict(last["folders"]) if last else {}, arriving
        if last:
            held = self._keyed(self._stored(last, touched), buckets)
            rows = held.join(arriving.select("_match").distinct(), "_match", "left_anti").unionByName(arriving)
        if touched:
            folder = f"{self.root}/data/{uuid.uuid4().hex}"
            # Small buckets share a task, and one with much of the table is spread over several.
            rows.drop("_match").hint("rebalance", "_bucket").write.partitionBy("_bucket").parquet(folder)
            folders |= dict.fromkeys(touched, folder)
        schema = last["schema"] if last else new.schema.json()
        record = [(last["version"] + 1 if last else 0, buckets, schema, folders)]
        self.spark.createDataFrame(record, RECORD).coalesce(1).write.mode("append").parquet(f"{self.root}/versions")
        return self.read()
