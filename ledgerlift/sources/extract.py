"""Chunked extraction of a source table by its creation time, or by even ranges of a key.

The time range [lo, hi] of ``creation_timestamp`` is cut into equal
ranges, half-open except the last, plus one more chunk for NULL times, so
no row is skipped.  For a JDBC source the same ranges become parallel
``predicates``; for any DataFrame source they become a ``chunk`` column and
the copy is written partitioned by it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession, functions as F

from ledgerlift.sinks.files import write_and_read, write_parquet


@dataclass(frozen=True)
class Bounds:
    lo_us: int | None
    hi_us: int | None


def time_bounds(df: DataFrame, column: str) -> Bounds:
    """Min and max of the column in microseconds (one aggregate row)."""
    row = df.agg(F.min(F.unix_micros(F.col(column))).alias("lo"), F.max(F.unix_micros(F.col(column))).alias("hi")).first()
    return Bounds(row["lo"], row["hi"])


def chunk_of(column: str, bounds: Bounds, chunks: int = 3) -> Column:
    """Chunk number of a row: min(k-1, floor(k*(t-lo)/(hi-lo))), k for NULL."""
    t = F.unix_micros(F.col(column))
    if bounds.lo_us is None:
        return F.lit(chunks)
    span = bounds.hi_us - bounds.lo_us
    if span == 0:
        inner = F.lit(0)
    else:
        inner = F.least(F.lit(chunks - 1), F.floor(F.lit(chunks) * (t - F.lit(bounds.lo_us)) / F.lit(span)).cast("int"))
    return F.when(t.isNull(), F.lit(chunks)).otherwise(inner).cast("int")


def chunk_edges(bounds: Bounds, chunks: int = 3) -> list[tuple[int, int | None, int | None]]:
    """(chunk, lower_us, upper_us) per chunk; the NULL chunk has no edges."""
    out = []
    if bounds.lo_us is not None:
        span = bounds.hi_us - bounds.lo_us
        for i in range(chunks):
            lower = bounds.lo_us + (i * span) // chunks
            upper = bounds.hi_us if i == chunks - 1 else bounds.lo_us + ((i + 1) * span) // chunks
            out.append((i, lower, upper))
    else:
        out.extend((i, None, None) for i in range(chunks))
    out.append((chunks, None, None))
    return out


def jdbc_predicates(column: str, bounds: Bounds, chunks: int = 3) -> list[str]:
    """WHERE clauses for a parallel ``spark.read.jdbc(predicates=...)`` read.

    Each row satisfies exactly one clause: ranges are half-open except the
    last, which is closed at the maximum, and NULL times get their own clause.
    """
    if bounds.lo_us is None:
        return [f"{column} IS NULL"]

    def ts(us: int) -> str:
        import datetime as dt

        return (dt.datetime(1970, 1, 1) + dt.timedelta(microseconds=us)).strftime("%Y-%m-%d %H:%M:%S.%f")

    preds = []
    if bounds.hi_us == bounds.lo_us:
        preds.append(f"{column} = TIMESTAMP '{ts(bounds.lo_us)}'")
    else:
        edges = chunk_edges(bounds, chunks)[:chunks]
        for i, lower, upper in edges:
            op = "<=" if i == chunks - 1 else "<"
            preds.append(f"{column} >= TIMESTAMP '{ts(lower)}' AND {column} {op} TIMESTAMP '{ts(upper)}'")
    preds.append(f"{column} IS NULL")
    return preds


def plan_time_chunks(df: DataFrame, column: str, chunks: int = 3) -> DataFrame:
    """One row per chunk (the NULL chunk last): its edges and its row count."""
    spark = df.sparkSession
    bounds = time_bounds(df, column)
    counts = df.select(chunk_of(column, bounds, chunks).alias("chunk")).groupBy("chunk").count()
    edges = spark.createDataFrame(chunk_edges(bounds, chunks), "chunk int, lo long, hi long")
    return (
        edges.join(counts, "chunk", "left")
        .select(
            F.col("chunk").cast("int").alias("chunk"),
            F.timestamp_micros("lo").alias("lower"),
            F.timestamp_micros("hi").alias("upper"),
            F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("rows"),
        )
    )


def read_jdbc_in_chunks(
    spark: SparkSession, url: str, table: str, column: str, properties: dict, chunks: int = 3
) -> DataFrame:
    """Read a JDBC table in parallel time chunks (bounds pushed to the database)."""
    bounds_q = f"(SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}) b"
    row = spark.read.jdbc(url, bounds_q, properties=properties).select(
        F.unix_micros(F.col("lo").cast("timestamp")).alias("lo"), F.unix_micros(F.col("hi").cast("timestamp")).alias("hi")
    ).first()
    preds = jdbc_predicates(column, Bounds(row["lo"], row["hi"]), chunks)
    return spark.read.jdbc(url, table, predicates=preds, properties=properties)


class CountMismatch(RuntimeError):
    """Source, written and read-back counts disagree, or are zero."""


def extract_in_chunks(source: DataFrame, path: str, column: str = "creation_timestamp", chunks: int = 3) -> DataFrame:
    """Copy ``source`` to a raw parquet folder partitioned by time chunk.

    The written count is observed during the write itself; the job fails
    unless source, written and read-back counts are equal and above zero.
    Returns the raw copy as read back.
    """
    spark = source.sparkSession
    bounds = time_bounds(source, column)
    source_count = source.count()
    if source_count == 0:
        raise CountMismatch("source is empty; nothing was written")
    obs = Observation("extract")
    tagged = source.withColumn("chunk", chunk_of(column, bounds, chunks)).observe(obs, F.count(F.lit(1)).alias("n"))
    write_parquet(tagged, path, "overwrite", partition_by=("chunk",))
    written = obs.get["n"]
    back = spark.read.parquet(path)
    back_count = back.count()
    if not (source_count == written == back_count and source_count > 0):
        raise CountMismatch(f"source={source_count} written={written} read_back={back_count}")
    return back.select(*source.columns, F.col("chunk").cast("int").alias("chunk"))


def _packed(batches: Iterator[pa.RecordBatch], most: int) -> Iterator[pa.RecordBatch]:
    """Join neighbouring keys to pieces of at most ``most`` rows; a key with more makes one of its own."""
    lower = upper = None
    rows, pieces = 0, []
    for batch in batches:
        for key, n in zip(batch.column("key").to_pylist(), batch.column("n").to_pylist()):
            if rows and rows + n > most:
                pieces.append((lower, upper, rows))
                rows = 0
            lower, upper, rows = (lower if rows else key), key, rows + n
    if rows:
        pieces.append((lower, upper, rows))
    yield pa.RecordBatch.from_pylist([dict(zip(("lower", "upper", "n"), p)) for p in pieces], PIECES)


PIECES = pa.schema([("lower", pa.string()), ("upper", pa.string()), ("n", pa.int64())])
# Pieces are this small a part of a range, so that cuts between them come near the ideal ones.
PIECES_PER_RANGE = 50
# Rows that a range may hold as a multiple of its even share.
SLACK = 1.2


def even_bounds(df: DataFrame, column: str, ranges: int) -> list[str]:
    """The greatest key of each of about ``ranges`` ranges of text keys with nearly equal rows.

    No range holds more than ``SLACK`` times its even share unless it holds a
    single key, and there are fewer than twice as many ranges as asked for.  Keys
    are counted, sorted over all tasks and joined to small pieces there; only the
    pieces, whose number depends on ``ranges`` alone, come together to be cut.
    """
    counts = df.filter(F.col(column).isNotNull()).groupBy(F.col(column).alias("key")).agg(F.count("*").alias("n"))
    total = df.select(F.count(column)).first()[0]
    piece = max(total // (ranges * PIECES_PER_RANGE), 1)
    pieces = counts.repartitionByRange("key").sortWithinPartitions("key").mapInArrow(partial(_packed, most=piece), "lower string, upper string, n long")
    bounds, rows, last = [], 0, None
    for row in sorted(pieces.collect(), key=lambda r: r["lower"].encode()):
        if rows and rows + row["n"] > SLACK * total / ranges:
            bounds.append(last)
            rows = 0
        rows, last = rows + row["n"], row["upper"]
    return [*bounds, last] if rows else []


def extract_in_even_ranges(source: DataFrame, path: str, column: str, ranges: int) -> DataFrame:
    """Copy ``source`` to a folder partitioned into key ranges of nearly equal size; return the copy with ``range_no``.

    All rows of a key lie in one range and rows without a key in one after the
    last.  Rows stay in the tasks that read them, so a key with very many rows is
    written by many.  The job fails unless source, written and read-back counts
    agree; an empty source gives an empty copy.
    """
    bounds = even_bounds(source, column, ranges)
    passed = F.size(F.filter(F.array(*[F.lit(b) for b in bounds]).cast("array<string>"), lambda b: b < F.col(column)))
    numbered = source.withColumn("range_no", F.when(F.col(column).isNull(), len(bounds)).otherwise(passed).cast("int"))
    written = Observation("even_ranges")
    copy = write_and_read(numbered.observe(written, F.count("*").alias("n")), path, partition_by=("range_no",))
    counts = source.count(), written.get["n"], copy.count()
    if len(set(counts)) > 1:
        raise CountMismatch("source={} written={} read_back={}".format(*counts))
    return copy


def extract_jdbc(spark: SparkSession, url: str, table: str, properties: dict, path: str) -> DataFrame:
    """Copy a JDBC table with no creation-time column to parquet in one read.

    Returns the copy as read back; the job fails unless source, written and
    read-back counts agree and are above zero.
    """
    source = spark.read.jdbc(url, table, properties=properties)
    source_count = source.count()
    if source_count == 0:
        raise CountMismatch("source is empty; nothing was written")
    obs = Observation("extract_jdbc")
    write_parquet(source.observe(obs, F.count(F.lit(1)).alias("n")), path, "overwrite")
    back = spark.read.parquet(path)
    back_count = back.count()
    if not (source_count == obs.get["n"] == back_count):
        raise CountMismatch(f"source={source_count} written={obs.get['n']} read_back={back_count}")
    return back
