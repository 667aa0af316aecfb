"""Row-level data-quality rules, evaluation, gate, audit and metrics.

Rules are Python objects; each turns into a column expression, so a whole
ruleset evaluates in one projection.  Uniqueness needs a count per key: it
is computed with a partial (map-side) aggregate and joined back, which lets
adaptive execution split a hot key instead of sending it to one task.

NULL semantics: a NULL has length 0, fails completeness, uniqueness,
comparisons and pattern matches, and passes date-type checks.  Patterns
must match the whole value.  A rule on an absent column is an error unless
it is optional, in which case it is skipped.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, functions as F, types as T

from ledgerlift.functions.dates import day_start, strict_date, utc_literal

PASSED, FAILED, SKIPPED = "P", "F", "S"
OUTCOME_PASSED, OUTCOME_FAILED = "Passed", "Failed"


@dataclass(frozen=True)
class Rule:
    """A rule on ``column``; ``source`` is the column read when it differs."""

    column: str
    optional: bool = False
    source: str | None = None

    @property
    def read(self) -> str:
        return self.source or self.column

    @property
    def text(self) -> str:
        raise NotImplementedError

    def passes(self, df: DataFrame) -> Column:
        raise NotImplementedError

    def needs_counts(self) -> bool:
        return False


@dataclass(frozen=True)
class IsComplete(Rule):
    @property
    def text(self) -> str:
        return f'IsComplete "{self.column}"'

    def passes(self, df: DataFrame) -> Column:
        return F.col(self.read).isNotNull()


@dataclass(frozen=True)
class IsUnique(Rule):
    @property
    def text(self) -> str:
        return f'IsUnique "{self.column}"'

    def needs_counts(self) -> bool:
        return True

    def passes(self, df: DataFrame) -> Column:
        return F.col(self.read).isNotNull() & (F.coalesce(F.col(count_column(self.read)), F.lit(0)) == 1)


@dataclass(frozen=True)
class ColumnLength(Rule):
    op: str = "<="
    limit: int = 0

    @property
    def text(self) -> str:
        return f'ColumnLength "{self.column}" {self.op} {self.limit}'

    def passes(self, df: DataFrame) -> Column:
        return _compare(F.length(F.coalesce(F.col(self.read), F.lit(""))), self.op, F.lit(self.limit))


@dataclass(frozen=True)
class ColumnValuesBefore(Rule):
    """``ColumnValues "c" < now()``, with ``now`` fixed to an as-of moment."""

    as_of: str = ""

    @property
    def text(self) -> str:
        return f'ColumnValues "{self.column}" < now()'

    def passes(self, df: DataFrame) -> Column:
        return F.coalesce(day_start(F.col(self.read)) < utc_literal(self.as_of), F.lit(False))


@dataclass(frozen=True)
class ColumnValuesAfter(Rule):
    """``ColumnValues "c" > now()``, with ``now`` fixed to an as-of moment."""

    as_of: str = ""

    @property
    def text(self) -> str:
        return f'ColumnValues "{self.column}" > now()'

    def passes(self, df: DataFrame) -> Column:
        return F.coalesce(day_start(F.col(self.read)) > utc_literal(self.as_of), F.lit(False))


@dataclass(frozen=True)
class ColumnMatches(Rule):
    pattern: str = ""

    @property
    def text(self) -> str:
        return f'ColumnValues "{self.column}" matches "{self.pattern}"'

    def passes(self, df: DataFrame) -> Column:
        return F.coalesce(F.col(self.read).rlike(f"\\A(?:{self.pattern})\\z"), F.lit(False))


@dataclass(frozen=True)
class ColumnIsDate(Rule):
    @property
    def text(self) -> str:
        return f'ColumnDataType "{self.column}" = "Date"'

    def passes(self, df: DataFrame) -> Column:
        c = F.col(self.read)
        return c.isNull() | strict_date(c).isNotNull()


@dataclass(frozen=True)
class IsString(Rule):
    @property
    def text(self) -> str:
        return f'IsString "{self.column}"'

    def passes(self, df: DataFrame) -> Column:
        return F.lit(isinstance(df.schema[self.read].dataType, T.StringType))


def _compare(left: Column, op: str, right: Column) -> Column:
    return {"<=": left <= right, "<": left < right, "=": left == right, ">=": left >= right, ">": left > right}[op]


def count_column(column: str) -> str:
    return f"_count_{column}"


def with_key_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Attach the number of rows sharing each value of the listed columns."""
    out = df
    for c in columns:
        counts = df.groupBy(F.col(c).alias("_k")).agg(F.count(F.lit(1)).alias(count_column(c))).filter("_k IS NOT NULL")
        out = out.join(counts.hint("merge"), out[c] == counts["_k"], "left").drop("_k")
    return out


def rule_outcomes(df: DataFrame, rules: Sequence[Rule]) -> tuple[DataFrame, list[Column]]:
    """Per rule, a column expression giving 'P', 'F' or 'S' for each row."""
    present = set(df.columns)
    for r in rules:
        if r.read not in present and not r.optional:
            raise ValueError(f"rule {r.text} reads absent column {r.read!r}")
    unique_cols = sorted({r.read for r in rules if r.needs_counts() and r.read in present})
    prepared = with_key_counts(df, unique_cols) if unique_cols else df
    outcomes = [
        F.lit(SKIPPED) if r.read not in present else F.when(r.passes(prepared), F.lit(PASSED)).otherwise(F.lit(FAILED))
        for r in rules
    ]
    return prepared, outcomes


def evaluate(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add rules_pass, rules_fail, rules_skip (rule texts in order) and outcome.

    Each rule lands in exactly one of the three lists.
    """
    prepared, outcomes = rule_outcomes(df, rules)

    def listed(code: str) -> Column:
        return F.array_compact(
            F.array(*[F.when(o == F.lit(code), F.lit(r.text)) for r, o in zip(rules, outcomes)])
        ).cast(T.ArrayType(T.StringType()))

    out = prepared.select(
        *[F.col(c) for c in df.columns],
        listed(PASSED).alias("rules_pass"),
        listed(FAILED).alias("rules_fail"),
        listed(SKIPPED).alias("rules_skip"),
    )
    return out.withColumn(
        "outcome", F.when(F.size("rules_fail") > 0, F.lit(OUTCOME_FAILED)).otherwise(F.lit(OUTCOME_PASSED))
    )


def gate(evaluated: DataFrame) -> DataFrame:
    """Rows whose verdict is not Failed."""
    return evaluated.filter(F.col("outcome") != F.lit(OUTCOME_FAILED))


def audit(evaluated: DataFrame, id_column: Column, run_id: str, entity: str) -> DataFrame:
    """Audit rows for every evaluated row: id ('EMPTY' when NULL), lists, verdict."""
    return evaluated.select(
        F.coalesce(id_column, F.lit("EMPTY")).alias("id"),
        F.lit(run_id).alias("global_migration_id"),
        F.lit(entity).alias("entity"),
        F.array_join("rules_pass", ", ").alias("rules_pass"),
        F.array_join("rules_fail", ", ").alias("rules_fail"),
        F.array_join("rules_skip", ", ").alias("rules_skip"),
        F.col("outcome").alias("result"),
    )


def metrics(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Passed, failed and skipped counts per rule, in one aggregate pass."""
    prepared, outcomes = rule_outcomes(df, rules)
    aggs = []
    for i, o in enumerate(outcomes):
        aggs += [
            F.count_if(o == F.lit(PASSED)).alias(f"p{i}"),
            F.count_if(o == F.lit(FAILED)).alias(f"f{i}"),
            F.count_if(o == F.lit(SKIPPED)).alias(f"s{i}"),
        ]
    totals = prepared.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(r.text).alias("rule"),
                F.lit(i + 1).alias("rule_order"),
                F.col(f"p{i}").alias("passed"),
                F.col(f"f{i}").alias("failed"),
                F.col(f"s{i}").alias("skipped"),
            )
            for i, r in enumerate(rules)
        ]
    )
    return totals.select(F.inline(rows))


def loan_rules(as_of: str | dt.datetime) -> list[Rule]:
    """The thirteen loan rules, in order."""
    as_of = as_of if isinstance(as_of, str) else as_of.strftime("%Y-%m-%d %H:%M:%S")
    return [
        ColumnValuesBefore("source_create_timestamp", as_of=as_of),
        ColumnValuesBefore("source_open_timestamp", as_of=as_of),
        ColumnValuesAfter("real_maturity_date", as_of=as_of),
        ColumnValuesAfter("max_maturity_date", as_of=as_of),
        ColumnValuesAfter("next_repayment_date", as_of=as_of),
        ColumnMatches("denomination", pattern="[a-zA-Z]*"),
        ColumnLength("denomination", op="=", limit=3),
        IsComplete("stakeholder_ids"),
        ColumnIsDate("fec_proposed_date"),
        ColumnIsDate("first_unpaid_op_date"),
        ColumnIsDate("block_date"),
        ColumnIsDate("original_maturity_date"),
        IsComplete("account_id"),
    ]


# Customer promotion rules, in order.
CUSTOMER_RULES = [ColumnLength("id", op="<=", limit=36), IsUnique("id"), IsComplete("id")]
# Customer dry-run rules: the promotion rules plus a type check.
CUSTOMER_DRY_RUN_RULES = CUSTOMER_RULES + [IsString("id")]
# Account dry-run rules; a column the table lacks is skipped.
ACCOUNT_DRY_RUN_RULES = [
    IsComplete("id", optional=True),
    IsComplete("product_version_id", optional=True),
    IsComplete("status", optional=True),
    IsComplete("stakeholder_ids", optional=True),
]
ACCOUNT_RULES = [IsComplete("id")]
# Posting dry-run rules; account_id and currency read the flat columns.
POSTING_DRY_RUN_RULES = [
    IsComplete("client_id"),
    IsComplete("account_id", source="target_account_id"),
    IsComplete("client_transaction_id"),
    IsComplete("amount"),
    IsComplete("currency", source="denomination"),
    IsComplete("value_timestamp"),
    IsComplete("booking_timestamp"),
]
POSTING_RULES = [IsComplete("client_id"), IsComplete("target_account_id")]
