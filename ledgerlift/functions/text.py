"""Text forms of values, as the reconciliation reports and staging print them."""

from __future__ import annotations

from pyspark.sql import Column, functions as F, types as T

# Second-precision timestamp text used by staging and reports.
SECOND_TEXT = "yyyy-MM-dd HH:mm:ss"
# ISO instant text the target core accepts for account dates.
ISO_INSTANT_TEXT = "yyyy-MM-dd'T'HH:mm:ss'Z'"


def ts_text(col: Column) -> Column:
    """Timestamp as 'yyyy-MM-dd HH:mm:ss' in the (UTC) session zone.

    Formatting only prints whole seconds, so fractions are cut, never rounded.
    """
    return F.date_format(col, SECOND_TEXT)


def list_text(col: Column) -> Column:
    """A list printed as '[a, b]'."""
    return F.concat(F.lit("["), F.array_join(col, ", "), F.lit("]"))


def value_text(col: Column, dtype: T.DataType) -> Column:
    """Text form of a value of any supported type; NULL stays NULL."""
    if isinstance(dtype, T.StringType):
        return col
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return ts_text(col)
    if isinstance(dtype, T.DateType):
        return F.date_format(col, "yyyy-MM-dd")
    if isinstance(dtype, T.ArrayType):
        return list_text(col.cast(T.ArrayType(T.StringType())))
    if isinstance(dtype, (T.MapType, T.StructType)):
        return F.to_json(col)
    return col.cast(T.StringType())


def canonical_text(col: Column, dtype: T.DataType) -> Column:
    """Text form with NULL as the empty string.

    Only NULL becomes ''; text that happens to contain 'NaN' is kept.
    """
    return F.coalesce(value_text(col, dtype), F.lit(""))
