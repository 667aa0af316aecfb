"""Staged account documents: account fields plus one typed parameter document.

The four product jobs (current, savings, overdraft, loan) are one operator
driven by a ``ProductSpec``: the parameter list with its wrappers, the
child tables folded into nested parameters, and how missing children are
treated.  Children are aggregated per parameter row before any join, so a
join only ever sees one row per parameter row.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, functions as F, types as T

from ledgerlift.functions.numbers import MONEY_DECIMAL, PARAMETER_DECIMAL
from ledgerlift.operators.conform import stage_rows
from ledgerlift.operators import nest as N

DECIMAL, ENUMERATION, STRING = "decimal_value", "enumeration_value", "string_value"


@dataclass(frozen=True)
class Parameter:
    """A wide parameter column and the wrapper its value travels in."""

    name: str
    wrapper: str


@dataclass(frozen=True)
class Child:
    """A child table folded into one nested parameter.

    ``kind`` is 'records' (sorted JSON array of objects), 'dates' (sorted
    JSON array of date text), 'map' (date-to-amount object, amounts summed),
    or 'single' (one JSON object per child row, not aggregated: each child
    row yields its own account row).  ``default`` is the text used when a
    parameter row has no children; None leaves such accounts out of staging,
    and ``without_children`` lists them.
    """

    name: str
    kind: str
    fields: Sequence[str] = ()
    key: str | None = None
    value: str | None = None
    default: str | None = "[]"
    decimals: Sequence[str] = ()


@dataclass(frozen=True)
class ProductSpec:
    name: str
    parameters: Sequence[Parameter]
    children: Sequence[Child] = field(default_factory=tuple)
    join: str = "inner"
    # Rates and amounts, those of children too, are rounded to this type.
    decimal: T.DecimalType = MONEY_DECIMAL


def parameter_text(col: Column, dtype: T.DataType, wrapper: str, decimal: T.DecimalType) -> Column:
    """A parameter value as the text the core expects inside its wrapper."""
    if wrapper == DECIMAL:
        if isinstance(dtype, (T.DoubleType, T.FloatType, T.DecimalType, T.StringType)):
            return col.try_cast(decimal).cast("string")
    if isinstance(dtype, (T.DateType,)):
        return F.date_format(col, "yyyy-MM-dd")
    return col.cast("string")


def encode_parameters(params: DataFrame, spec: ProductSpec, nested: Mapping[str, Column] | None = None, within: str = "") -> Column:
    """The JSON parameter document: {name: {wrapper: text-or-null}} in spec order.

    ``within`` is the path before the names of the columns where they lie in a struct.
    Nested children follow as JSON text under ``string_value``.  NULL values
    stay as JSON null, so the document always names every parameter.
    """
    types = {f.name: f.dataType for f in params.schema.fields}
    entries = [
        F.struct(parameter_text(F.col(f"{within}{p.name}"), types[p.name], p.wrapper, spec.decimal).alias(p.wrapper)).alias(p.name)
        for p in spec.parameters
    ]
    for name, text in (nested or {}).items():
        entries.append(F.struct(text.alias(STRING)).alias(name))
    return F.to_json(F.struct(*entries), {"ignoreNullFields": "false"})


def _child_rows(child: Child, df: DataFrame, decimal: T.DecimalType) -> DataFrame:
    """(parameter_values_id, text) per parameter row for one child table."""
    if child.kind == "records":
        cast = df.withColumns({c: F.col(c).try_cast(decimal) for c in child.decimals})
        nested = N.nest_structs(cast, "parameter_values_id", child.fields, "_c")
        return nested.select("parameter_values_id", F.to_json("_c").alias(child.name))
    if child.kind == "dates":
        return N.nest_sorted_dates(df, "parameter_values_id", child.key, child.name)
    if child.kind == "map":
        m = N.nest_map(df, "parameter_values_id", F.date_format(F.col(child.key), "yyyy-MM-dd"), child.value, child.name, MONEY_DECIMAL)
        return m.select("parameter_values_id", F.to_json(child.name).alias(child.name))
    if child.kind == "single":
        cast = df.withColumns({c: F.col(c).try_cast(decimal) for c in child.decimals})
        return cast.select("parameter_values_id", F.to_json(F.struct(*child.fields)).alias(child.name))
    raise ValueError(f"unknown child kind {child.kind!r}")


def stage_accounts(
    accounts: DataFrame,
    params: DataFrame,
    children: Mapping[str, DataFrame],
    spec: ProductSpec,
) -> DataFrame:
    """One staged row per (account, parameter row) pair of this product.

    Account columns keep their order, without the extract stamp and with
    source timestamps as second-precision UTC text; ``parameter_values``
    holds the encoded document.

    All tables grow with the number of accounts, so none is broadcast, and
    documents, many times the size of their parameters, are built after the joins.
    """
    p = params
    nested: dict[str, Column] = {}
    for child in spec.children:
        rows = _child_rows(child, children[child.name], spec.decimal).withColumnRenamed("parameter_values_id", "_pvid")
        how = "left" if child.default is not None else "inner"
        p = p.join(rows.hint("merge"), p["id"] == rows["_pvid"], how).drop("_pvid")
        text = F.col(f"_values.{child.name}")
        nested[child.name] = F.coalesce(text, F.lit(child.default)) if child.default is not None else text
    values = p.select(F.col("account_id").alias("_acc"), F.struct(*[x.name for x in (*spec.parameters, *spec.children)]).alias("_values"))
    staged = stage_rows(accounts)
    joined = staged.join(values.hint("merge"), staged["id"] == values["_acc"], spec.join)
    document = F.when(F.col("_values").isNotNull(), encode_parameters(p, spec, nested, "_values."))
    return joined.select(*staged.columns, document.alias("parameter_values"))


# Current-account parameters in document order, each with its wrapper.
CA_PARAMETERS = (
    Parameter("accrual_precision", DECIMAL),
    Parameter("application_precision", DECIMAL),
    Parameter("apply_interest_and_skip_end_of_day", ENUMERATION),
    Parameter("denomination", STRING),
    Parameter("deposit_non_term_interest_code", STRING),
    Parameter("interest_application_day", DECIMAL),
    Parameter("interest_application_frequency", ENUMERATION),
    Parameter("interest_resolve_type", STRING),
    Parameter("margin_interest_rate", DECIMAL),
    Parameter("minimum_balance", DECIMAL),
    Parameter("minimum_balance_requirement", DECIMAL),
    Parameter("overdraft_account_id", STRING),
    Parameter("overdraft_original_limit", DECIMAL),
    Parameter("overdraft_limit_block", ENUMERATION),
    Parameter("account_status_requested_by", ENUMERATION),
)
# Savings parameters in document order.
SA_PARAMETERS = (
    Parameter("account_status_requested_by", ENUMERATION),
    Parameter("accrual_precision", DECIMAL),
    Parameter("add_on_principal_days_before_maturity", DECIMAL),
    Parameter("add_on_principal_during_tenure", ENUMERATION),
    Parameter("add_on_principal_on_maturity_day", ENUMERATION),
    Parameter("adjusted_interest_day", DECIMAL),
    Parameter("application_precision", DECIMAL),
    Parameter("branch_internal_account", STRING),
    Parameter("customer_nominated_account", STRING),
    Parameter("days_in_year", ENUMERATION),
    Parameter("denomination", STRING),
    Parameter("deposit_non_term_interest_code", STRING),
    Parameter("desired_maturity_date", STRING),
    Parameter("early_partial_withdrawal_allowed", ENUMERATION),
    Parameter("effective_interest_rate", DECIMAL),
    Parameter("immediate_interest_date", STRING),
    Parameter("interest_application_frequency", ENUMERATION),
    Parameter("interest_application_type", ENUMERATION),
    Parameter("interest_resolve_type", STRING),
    Parameter("minimum_balance", DECIMAL),
    Parameter("minimum_balance_after_partial_withdrawal", DECIMAL),
    Parameter("minimum_initial_deposit", DECIMAL),
    Parameter("minimum_partial_withdrawal_amount", DECIMAL),
    Parameter("multiple_deposit_allowed", ENUMERATION),
    Parameter("new_interest_rate_update_method", ENUMERATION),
    Parameter("number_of_days_to_end_reminder_return_withdrawal", DECIMAL),
    Parameter("number_of_days_to_start_reminder_return_withdrawal", DECIMAL),
    Parameter("proposed_deposit_amount", DECIMAL),
    Parameter("rollover_option", ENUMERATION),
    Parameter("savings_account_status", ENUMERATION),
    Parameter("term_start_date", STRING),
    Parameter("withdrawal_amount", DECIMAL),
)
# Overdraft parameters in document order.
OD_PARAMETERS = (
    Parameter("accrual_precision", DECIMAL),
    Parameter("denomination", STRING),
    Parameter("original_maturity_date", STRING),
    Parameter("penalty_interest_rate", DECIMAL),
    Parameter("write_off", ENUMERATION),
    Parameter("penalty_principal_rate_multiplier", DECIMAL),
    Parameter("debt_group", DECIMAL),
    Parameter("fixed_interest_term", DECIMAL),
    Parameter("application_precision", DECIMAL),
    Parameter("minimum_interest_rate", DECIMAL),
    Parameter("maximum_interest_rate", DECIMAL),
    Parameter("interest_repayment_method", ENUMERATION),
    Parameter("days_in_year", ENUMERATION),
    Parameter("grace_period_for_interest", DECIMAL),
    Parameter("start_from_actual_due_date", ENUMERATION),
    Parameter("current_account_id", STRING),
)
# Loan parameters in document order.
LOAN_PARAMETERS = (
    Parameter("accrual_precision", DECIMAL),
    Parameter("application_precision", DECIMAL),
    Parameter("days_in_year", ENUMERATION),
    Parameter("debt_group", DECIMAL),
    Parameter("denomination", STRING),
    Parameter("disbursement_account", STRING),
    Parameter("fixed_interest_term", DECIMAL),
    Parameter("grace_period_for_interest", DECIMAL),
    Parameter("grace_period_for_principal", DECIMAL),
    Parameter("interest_repayment_method", ENUMERATION),
    Parameter("maximum_interest_rate", DECIMAL),
    Parameter("minimum_interest_rate", DECIMAL),
    Parameter("original_maturity_date", STRING),
    Parameter("penalty_interest_rate", DECIMAL),
    Parameter("penalty_principal_rate_multiplier", DECIMAL),
    Parameter("principal", DECIMAL),
    Parameter("start_from_actual_due_date", ENUMERATION),
    Parameter("write_off", ENUMERATION),
)

BLOCKADE = Child("blockade", "records", fields=("blockade_id", "start", "end", "block_amount"), default="[]")

CURRENT_ACCOUNT = ProductSpec("CA", CA_PARAMETERS, (BLOCKADE,), decimal=PARAMETER_DECIMAL)
SAVINGS = ProductSpec(
    "SA",
    SA_PARAMETERS,
    (
        BLOCKADE,
        Child("withdrawal_tracker", "map", key="withdrawal_date", value="amount", default="{}"),
    ),
)
OVERDRAFT = ProductSpec(
    "OD",
    OD_PARAMETERS,
    (
        Child("fixed_interest_rate", "single", fields=("start_date", "end_date", "rate"), default=None, decimals=("rate",)),
        Child("original_due_interest_dates", "dates", key="due_date", default=None),
    ),
)
LOAN = ProductSpec(
    "LOAN",
    LOAN_PARAMETERS,
    (
        Child(
            "auto_rollover_interest_schedule_plan", "records",
            fields=("base_rate_code", "spread_rate", "update_date"), default="[]", decimals=("spread_rate",),
        ),
        Child("fixed_interest_rate", "records", fields=("start_date", "end_date", "rate"), default="[]", decimals=("rate",)),
        Child("original_due_interest_dates", "dates", key="due_date", default="[]"),
        Child(
            "original_due_principal_records", "records",
            fields=("due_principal_amount", "original_due_principal_date"), default="{}",
            decimals=("due_principal_amount",),
        ),
    ),
)
PRODUCTS = {"CA": CURRENT_ACCOUNT, "SA": SAVINGS, "OD": OVERDRAFT, "LOAN": LOAN}


def decimal_overflows(params: DataFrame, spec: ProductSpec) -> DataFrame:
    """Parameter rows whose decimal parameters do not fit the product's decimal type."""
    types = {f.name: f.dataType for f in params.schema.fields}
    cols = [
        p.name for p in spec.parameters
        if p.wrapper == DECIMAL and isinstance(types.get(p.name), (T.DoubleType, T.FloatType, T.DecimalType, T.StringType))
    ]
    failed = F.array_compact(
        F.array(*[F.when(F.col(c).isNotNull() & F.col(c).try_cast(spec.decimal).isNull(), F.lit(c)) for c in cols])
    )
    return params.select("id", "account_id", failed.alias("cast_failed")).filter(F.size("cast_failed") > 0)


def without_children(
    accounts: DataFrame, params: DataFrame, children: Mapping[str, DataFrame], spec: ProductSpec
) -> DataFrame:
    """Accounts that ``stage_accounts`` leaves out as a child they need is missing.

    One row per (account, parameter row) pair: the account's id, the parameter
    row's id and the names of the missing children.
    """
    needed = [child.name for child in spec.children if child.default is None]
    pairs = params.select(F.col("id").alias("parameter_values_id"), F.col("account_id").alias("_acc"))
    for name in needed:
        present = children[name].select(F.col("parameter_values_id").alias("_pvid"), F.lit(True).alias(f"_{name}")).distinct()
        pairs = pairs.join(present, pairs["parameter_values_id"] == present["_pvid"], "left").drop("_pvid")
    absent = F.array_compact(F.array(*[F.when(F.col(f"_{n}").isNull(), F.lit(n)) for n in needed])).cast("array<string>")
    pairs = pairs.select("parameter_values_id", "_acc", absent.alias("missing")).filter(F.size("missing") > 0)
    return accounts.select("id").join(pairs, F.col("id") == F.col("_acc")).drop("_acc")
