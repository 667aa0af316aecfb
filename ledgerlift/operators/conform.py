"""Row-level conforming: drop, cast, rename, recode, stringify and stamp.

Each function is a narrow DataFrame-to-DataFrame step, so Catalyst fuses a
chain of them into one projection inside whole-stage codegen.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, functions as F, types as T

from ledgerlift.functions.dates import strict_date
from ledgerlift.functions.ids import run_id_of
from ledgerlift.functions.numbers import PARAMETER_DECIMAL
from ledgerlift.functions.text import canonical_text, ts_text

EXTRACT_STAMP = "creation_timestamp"
SOURCE_TIMESTAMPS = ("source_create_timestamp", "source_open_timestamp", "source_close_timestamp")


def drop_extract_stamp(df: DataFrame) -> DataFrame:
    """Remove the extract time column when present."""
    return df.drop(EXTRACT_STAMP) if EXTRACT_STAMP in df.columns else df


def normalize_timestamps(df: DataFrame, columns: Iterable[str] = SOURCE_TIMESTAMPS) -> DataFrame:
    """Turn the listed timestamp columns that exist into second-precision text."""
    present = [c for c in columns if c in df.columns]
    return df.withColumns({c: ts_text(F.col(c)) for c in present}) if present else df


def stage_rows(df: DataFrame, columns: Iterable[str] = SOURCE_TIMESTAMPS) -> DataFrame:
    """Raw to staging: drop the extract stamp and render source timestamps."""
    return normalize_timestamps(drop_extract_stamp(df), columns)


def cast_decimals(
    df: DataFrame,
    columns: Sequence[str],
    dtype: T.DecimalType = PARAMETER_DECIMAL,
    report: str | None = "cast_failed",
) -> DataFrame:
    """Cast columns to a decimal, NULL on overflow; optionally list failures.

    ``report`` names an array column listing, in column order, the columns
    that were non-NULL but did not fit.  The job never fails on overflow.
    """
    casts = {c: F.col(c).try_cast(dtype) for c in columns}
    out = df
    if report:
        failed = F.array_compact(
            F.array(*[F.when(F.col(c).isNotNull() & casts[c].isNull(), F.lit(c)) for c in columns])
        )
        out = out.withColumn(report, failed)
    return out.withColumns(casts)


def require_not_null(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Keep rows with a value in every listed column ('' is a value)."""
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(c).isNotNull()
    return df.filter(cond)


def filter_spec(
    df: DataFrame,
    condition: str | None = None,
    date_column: str | None = None,
    start: str | None = None,
    end: str | None = None,
) -> DataFrame:
    """Apply a free-form SQL condition and an inclusive day range.

    The range compares calendar days (UTC), so a timestamp late on the end day
    is still in range.  NULL fails both tests.
    """
    out = df
    if condition:
        out = out.filter(F.expr(condition))
    if date_column:
        day = F.to_date(F.col(date_column))
        if start:
            out = out.filter(day >= F.lit(start).cast("date"))
        if end:
            out = out.filter(day <= F.lit(end).cast("date"))
    return out


def rename_columns(df: DataFrame, renames: Sequence[tuple[str, str]] | Mapping[str, str]) -> DataFrame:
    """Rename one after another in the given order, ignoring absent names."""
    pairs = list(renames.items()) if isinstance(renames, Mapping) else list(renames)
    out = df
    for old, new in pairs:
        if old in out.columns:
            out = out.withColumnRenamed(old, new)
    return out


@dataclass(frozen=True)
class ColumnMapping:
    """One target column of an apply-mapping step."""

    source: str | None
    target: str
    dtype: str


def apply_mapping(df: DataFrame, mapping: Sequence[ColumnMapping]) -> DataFrame:
    """Select, rename and cast in one projection.

    A mapping whose source is absent produces a typed NULL.  Text cast to a
    date must be an exact 'yyyy-MM-dd' day, otherwise NULL.
    """
    cols: list[Column] = []
    types = dict(df.dtypes)
    for m in mapping:
        if m.source is None or m.source not in df.columns:
            cols.append(F.lit(None).cast(m.dtype).alias(m.target))
            continue
        src = F.col(m.source)
        if m.dtype == "date" and types[m.source] == "string":
            cols.append(strict_date(src).alias(m.target))
        elif types[m.source] == m.dtype:
            cols.append(src.alias(m.target))
        else:
            cols.append(src.try_cast(m.dtype).alias(m.target))
    return df.select(*cols)


def recode_values(df: DataFrame, rules: Mapping[str, tuple[str, str]]) -> DataFrame:
    """Per column, replace one exact value with another; all else is kept."""
    return df.withColumns(
        {c: F.when(F.col(c) == F.lit(old), F.lit(new)).otherwise(F.col(c)) for c, (old, new) in rules.items()}
    )


def canonical_strings(df: DataFrame) -> DataFrame:
    """Every column as text with NULL as ''; lists print as '[a, b]'."""
    return df.select(*[canonical_text(F.col(f.name), f.dataType).alias(f.name) for f in df.schema.fields])


def stamp_run(df: DataFrame, entity: str, execution_id: str) -> DataFrame:
    """Add the entity and the run id taken from the caller's execution id."""
    return df.withColumns({"entity": F.lit(entity), "global_migration_id": F.lit(run_id_of(execution_id))})


def dedupe_rows(df: DataFrame, *kept: str) -> DataFrame:
    """Drop rows equal in every column (NULL equals NULL).

    The aggregate combines copies map-side first, so even a group of copies
    holding a large share of the table shuffles one row per map task.

    A caller that needs few columns names them in ``kept`` and gets only these.
    Rows are still told apart by every column, but the other texts are moved as
    one digest.
    """
    if not kept:
        return df.dropDuplicates()
    others = [f for f in df.schema.fields if f.name not in kept]
    texts = [f.name for f in others if isinstance(f.dataType, T.StringType)]
    rest = [f.name for f in others if f.name not in texts]
    return df.select(*kept, *rest, _digest(texts).alias("_texts")).dropDuplicates().select(*kept)


def _digest(texts: Sequence[str]) -> Column:
    """128 bits that tell lists of texts apart; each has its length before it, so NULL, '' and shifted texts differ."""
    parts = [F.coalesce(F.concat(F.octet_length(t), F.lit(":"), F.col(t)), F.lit("-")) for t in texts]
    return F.substring(F.unhex(F.sha2(F.concat(F.lit(""), *parts), 256)), 1, 16)


def dedupe_by_whole_row(df: DataFrame) -> DataFrame:
    """Drop repeated rows like ``dedupe_rows``, after joins by a key that may hold much of all rows.

    ``dedupe_rows`` compares rows where a join has dealt them, so all rows of a
    frequent key stay in one task.  Here each row is compared as one value and
    dealt anew by it, which also lets Spark split that key's join.
    """
    return df.select(F.struct(*df.columns).alias("_row")).distinct().select("_row.*")
