"""Date and time expressions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, functions as F

_ISO_DAY = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def strict_date(col: Column) -> Column:
    """Parse exact 'yyyy-MM-dd' text naming a real calendar day, else NULL.

    '2024-02-30', '0000-00-00', '31.12.2030', '2024-2-3' and '' give NULL.
    """
    return F.when(col.rlike(_ISO_DAY), F.try_to_date(col, "yyyy-MM-dd"))


def is_valid_day_text(col: Column) -> Column:
    """True when the text is a valid 'yyyy-MM-dd' day; NULL input gives NULL."""
    return strict_date(col).isNotNull()


def utc_literal(moment: str | dt.datetime) -> Column:
    """A timestamp literal for an as-of moment given as UTC text or datetime."""
    if isinstance(moment, dt.datetime):
        moment = moment.strftime("%Y-%m-%d %H:%M:%S.%f")
    return F.to_timestamp(F.lit(moment))


def day_start(col: Column) -> Column:
    """A date (or timestamp) as a timestamp; dates become their UTC midnight."""
    return col.cast("timestamp")


def cut_to_millis(col: Column) -> Column:
    """Timestamp with everything below milliseconds cut off."""
    return F.timestamp_millis(F.unix_millis(col))


def parse_instant(col: Column) -> Column:
    """Parse ISO instant text such as '2026-03-02T06:02:42.049067Z'."""
    return F.coalesce(
        F.try_to_timestamp(col, F.lit("yyyy-MM-dd'T'HH:mm:ss.SSSSSSX")),
        F.try_to_timestamp(col, F.lit("yyyy-MM-dd'T'HH:mm:ss.SSSX")),
        F.try_to_timestamp(col, F.lit("yyyy-MM-dd'T'HH:mm:ssX")),
        F.try_to_timestamp(col),
    )
