"""Money and rate expressions; money is decimal, never double text."""

from __future__ import annotations

from pyspark.sql import Column, functions as F, types as T

# Scale of parameter rates and amounts in the target core.
PARAMETER_DECIMAL = T.DecimalType(12, 4)
# Scale of balances and posting legs.
MONEY_DECIMAL = T.DecimalType(28, 4)
# Scale of replayed transfer amounts.
TRANSFER_DECIMAL = T.DecimalType(28, 2)

# Plain decimal text: optional sign, digits, optional fraction.
DECIMAL_TEXT = r"^[+-]?[0-9]+(\.[0-9]+)?$"


def to_decimal(col: Column, dtype: T.DecimalType = PARAMETER_DECIMAL) -> Column:
    """Cast to a decimal, rounding half-up; NULL when the value does not fit."""
    return col.try_cast(dtype)


def parse_amount(col: Column, dtype: T.DecimalType = TRANSFER_DECIMAL) -> Column:
    """Parse plain decimal text (blanks trimmed); NULL when it is not one."""
    text = F.trim(col)
    return F.when(text.rlike(DECIMAL_TEXT), text.try_cast(dtype))


def parse_integer(col: Column) -> Column:
    """Base-10 integer text after trimming blanks, else NULL."""
    text = F.trim(col)
    return F.when(text.rlike(r"^[+-]?[0-9]+$"), text.try_cast(T.LongType()))


def fixed_text(col: Column, scale: int = 4) -> Column:
    """Decimal printed with exactly ``scale`` decimals, sign kept."""
    return col.cast(T.DecimalType(38, scale)).cast(T.StringType())
