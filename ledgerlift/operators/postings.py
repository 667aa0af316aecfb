"""Opening balances as balanced double-entry posting legs.

A wide balance row becomes an ordered array of leg structs with native
expressions (``array`` of ``when`` then ``array_compact``), so the whole
transformation stays in whole-stage codegen with no Python.

Leg rule, with sign ``s`` (+1 current and savings, -1 overdraft and loan):

1. a non-zero default balance ``d`` gives two DEFAULT legs: the target
   with credit ``s*d > 0``, then the branch internal account, opposite;
2. each non-zero sub-balance ``v`` gives one leg on the target, address
   the upper-cased balance name, credit ``s*v > 0``;
3. a non-zero sum ``t`` of the sub-balances gives an INTERNAL_CONTRA leg on
   the target with credit ``s*t < 0``;
4. tracker legs come last.

Amounts are decimal(28,4), rounded half-up, sign kept, so per instruction
and asset the absolute credits equal the absolute debits.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, functions as F, types as T

from ledgerlift.functions.numbers import MONEY_DECIMAL, fixed_text

COMMERCIAL_BANK_MONEY = "COMMERCIAL_BANK_MONEY"
COMMITTED = "POSTING_PHASE_COMMITTED"
BRANCH_INTERNAL_ACCOUNT = "branch_internal_account"
TARGET = "target"

LEG_TYPE = T.StructType(
    [
        T.StructField("credit", T.BooleanType()),
        T.StructField("amount", MONEY_DECIMAL),
        T.StructField("denomination", T.StringType()),
        T.StructField("account_id", T.StringType()),
        T.StructField("account_address", T.StringType()),
        T.StructField("asset", T.StringType()),
        T.StructField("phase", T.StringType()),
    ]
)


@dataclass(frozen=True)
class Balance:
    """A sub-balance column and the address its leg posts to."""

    column: str
    address: str | None = None

    @property
    def account_address(self) -> str:
        return self.address or self.column.upper()


@dataclass(frozen=True)
class Tracker:
    """A numeric tracker leg (and optional contra) posted after the balances."""

    column: str
    address: str
    denomination: str
    asset: str
    credit_when_negative: bool
    with_contra: bool


@dataclass(frozen=True)
class LegSpec:
    sign: int
    balances: Sequence[Balance]
    trackers: Sequence[Tracker] = field(default_factory=tuple)
    denomination: str | None = None


def _leg(credit: Column, amount: Column, denomination: Column, account: Column, address: Column, asset: str = COMMERCIAL_BANK_MONEY) -> Column:
    return F.struct(
        credit.alias("credit"),
        amount.alias("amount"),
        denomination.alias("denomination"),
        account.alias("account_id"),
        address.alias("account_address"),
        F.lit(asset).alias("asset"),
        F.lit(COMMITTED).alias("phase"),
    )


def legs(spec: LegSpec, target: Column, denomination: Column, internal: Column | None = None) -> Column:
    """The ordered legs of one balance row as ``array<struct>``.

    ``internal`` is the counter-account of the default balance; it defaults
    to the literal branch internal account.
    """
    s = F.lit(spec.sign)
    denom = F.lit(spec.denomination) if spec.denomination else denomination
    internal = internal if internal is not None else F.lit(BRANCH_INTERNAL_ACCOUNT)
    d = F.col("default_balance").try_cast(MONEY_DECIMAL)
    subs = [(b, F.col(b.column).try_cast(MONEY_DECIMAL)) for b in spec.balances]
    total = _contra_total(spec)
    items = [
        F.when(d != 0, _leg(s * d > 0, d, denom, target, F.lit("DEFAULT"))),
        F.when(d != 0, _leg(~(s * d > 0), d, denom, internal, F.lit("DEFAULT"))),
    ]
    items += [F.when(v != 0, _leg(s * v > 0, v, denom, target, F.lit(b.account_address))) for b, v in subs]
    items.append(F.when(total != 0, _leg(s * total < 0, total, denom, target, F.lit("INTERNAL_CONTRA"))))
    for t in spec.trackers:
        v = F.col(t.column).try_cast(MONEY_DECIMAL)
        credit = (v < 0) if t.credit_when_negative else (v > 0)
        if t.with_contra:
            items.append(F.when(v != 0, _leg(credit, v, F.lit(t.denomination), target, F.lit(t.address), t.asset)))
            items.append(F.when(v != 0, _leg(~credit, v, F.lit(t.denomination), target, F.lit("INTERNAL_CONTRA"), t.asset)))
        else:
            items.append(F.when(v != 0, _leg(credit, v, F.lit(t.denomination), target, F.lit("INTERNAL_CONTRA"), t.asset)))
    return F.array_compact(F.array(*items)).cast(T.ArrayType(LEG_TYPE))


def balance_columns(spec: LegSpec) -> list[str]:
    return ["default_balance"] + [b.column for b in spec.balances] + [t.column for t in spec.trackers]


def _contra_total(spec: LegSpec) -> Column:
    """Sum of the sub-balances; NULL if it, or one of them, doesn't fit."""
    wide = T.DecimalType(38, 4)
    subs = [F.col(b.column).try_cast(MONEY_DECIMAL).cast(wide) for b in spec.balances]
    return sum(subs, F.lit(0).cast(wide)).try_cast(MONEY_DECIMAL)


def unusable_balance_reason(spec: LegSpec) -> Column:
    """Why a row can't be posted: NULL balances, or ones that are no amount or too large; else NULL.

    Posting the rest of such a row would leave its legs unbalanced.
    """

    def named(text: str, test) -> Column:
        found = F.array_compact(F.array(*[F.when(test(F.col(c)), F.lit(c)) for c in balance_columns(spec)]))
        return F.when(F.size(found) > 0, F.concat(F.lit(text), F.array_join(found, ", ")))

    return F.coalesce(
        named("null balance: ", lambda c: c.isNull()),
        named("balance is no amount: ", lambda c: c.try_cast(MONEY_DECIMAL).isNull()),
        F.when(_contra_total(spec).isNull(), F.lit("sum of balances is too large")),
    )


def batch_details(run_id: str, target: Column) -> Column:
    """Batch details JSON: run id, target account and the migration context."""
    return F.to_json(
        F.struct(F.lit(run_id).alias("global_migration_id"), target.alias("account_id"), F.lit("migration").alias("context"))
    )


def stage_postings(batches: DataFrame, balances: DataFrame, spec: LegSpec, run_id: str) -> DataFrame:
    """Pair batches with balance rows and build legs; flag unusable rows.

    Batches without a transaction id or target account are dropped first.
    Returns every pair with ``legs`` (NULL for rejects) and ``reject_reason``.
    """
    b = batches.filter(F.col("client_transaction_id").isNotNull() & F.col("target_account_id").isNotNull())
    joined = b.join(balances.hint("merge"), b["id"] == balances["posting_instruction_batch_id"], "inner")
    target = F.col("target_account_id")
    reason = unusable_balance_reason(spec)
    return joined.select(
        "client_id",
        "client_batch_id",
        "client_transaction_id",
        "target_account_id",
        F.when(reason.isNull(), legs(spec, target, F.col("denomination"))).alias("legs"),
        batch_details(run_id, target).alias("batch_details"),
        reason.alias("reject_reason"),
    )


def instruction_document(legs_col: Column, client_transaction_id: Column, target: Column) -> Column:
    """The staged instruction: legs under custom_instruction.postings, amounts as text."""
    text_legs = F.transform(
        legs_col,
        lambda l: F.struct(
            l["credit"].alias("credit"),
            fixed_text(l["amount"], 4).alias("amount"),
            l["denomination"].alias("denomination"),
            l["account_id"].alias("account_id"),
            l["account_address"].alias("account_address"),
            l["asset"].alias("asset"),
            l["phase"].alias("phase"),
        ),
    )
    return F.to_json(
        F.struct(
            client_transaction_id.alias("client_transaction_id"),
            F.struct(text_legs.alias("postings")).alias("custom_instruction"),
            F.struct(target.alias("originating_account_id")).alias("instruction_details"),
            F.struct(
                F.struct(F.lit(True).alias("all"), F.array().cast("array<string>").alias("restriction_set_ids")).alias("restrictions")
            ).alias("override"),
        )
    )


def explode_legs(balances: DataFrame, spec: LegSpec, key: str = "posting_instruction_batch_id") -> DataFrame:
    """One row per leg of each complete balance row, with its 0-based number.

    The target is the label 'target'; the default balance's counter leg is
    the branch internal account.
    """
    complete = balances.filter(unusable_balance_reason(spec).isNull())
    arr = legs(spec, F.lit(TARGET), F.lit(None).cast("string"))
    return complete.select(key, F.posexplode(arr).alias("leg_no", "leg")).select(
        key,
        F.col("leg_no").cast("int").alias("leg_no"),
        F.col("leg.account_id").alias("account"),
        F.col("leg.account_address").alias("account_address"),
        F.col("leg.credit").alias("credit"),
        F.col("leg.amount").alias("amount"),
    )


# Current-account sub-balances in leg order; the column name keeps its
# historical misspelling while the address is spelled correctly.
CA_LEGS = LegSpec(
    sign=1,
    balances=(
        Balance("accrued_interest_payable"),
        Balance("inactive_day_count"),
        Balance("utlised_overdraft", "UTILISED_OVERDRAFT"),
    ),
)
# Savings sub-balances, then the rate tracker and the application-date tracker
# (a leg and its contra).  The rate is a setting, not money: the core takes its
# single leg without a counterpart, so that asset doesn't balance.
SA_LEGS = LegSpec(
    sign=1,
    balances=tuple(
        Balance(c)
        for c in (
            "accrued_interest_payable", "daily_interest_amount_tracker", "accrued_demand_interest_payable",
            "applied_interest_tracker", "pending_cash_out",
        )
    ),
    trackers=(
        Tracker("effective_interest_rate", "INTERNAL_CONTRA", "RATE", "PRODUCT_CONFIGURATION", True, False),
        Tracker("application_date", "APPLICATION_DATE", "DATE", "EVENT_TRACKER", False, True),
    ),
)
# Overdraft sub-balances, reversed sign convention.
OD_LEGS = LegSpec(
    sign=-1,
    balances=tuple(
        Balance(c)
        for c in (
            "principal", "accrued_interest_receivable", "due_interest", "due_principal", "overdue_interest",
            "overdue_principal", "interest_penalty_tracked", "interest_penalty_accrued", "interest_penalty_applied",
            "principal_penalty_tracked", "principal_penalty_accrued", "principal_penalty_applied",
            "adhoc_due_interest_tracker", "chargeable_accrued_principal_penalty", "chargeable_accrued_interest",
            "chargeable_accrued_interest_penalty", "aggregate_balance",
        )
    ),
)
# Loan sub-balances, reversed sign convention, then the base-rate tracker.
LOAN_LEGS = LegSpec(
    sign=-1,
    balances=tuple(
        Balance(c)
        for c in (
            "original_principal", "principal", "accrued_interest_receivable", "due_interest", "due_principal",
            "overdue_interest", "overdue_principal", "interest_penalty_tracked", "interest_penalty_accrued",
            "interest_penalty_applied", "principal_penalty_tracked", "principal_penalty_accrued",
            "principal_penalty_applied", "fixed_interest_type_repaid_tracker", "fixed_total_interest_amount_tracker",
            "interest_accrual_adjustment_tracker", "adhoc_due_interest_tracker", "chargeable_accrued_principal_penalty",
            "chargeable_accrued_interest", "chargeable_accrued_interest_penalty", "aggregate_balance",
        )
    ),
    trackers=(Tracker("base_interest_rate", "BASE_INTEREST_RATE", "RATE", "PRODUCT_CONFIGURATION", True, True),),
)
LEG_SPECS = {"CA": CA_LEGS, "SA": SA_LEGS, "OD": OD_LEGS, "LOAN": LOAN_LEGS}


def leg_totals(legs_col: Column) -> Column:
    """Per asset of one instruction: absolute credit and debit totals of its legs.

    Computed inside the row with higher-order functions, so checking
    balance needs no explode and no shuffle.
    """
    zero = F.lit(0).cast(T.DecimalType(38, 4))

    def total(asset: Column, credit: bool) -> Column:
        picked = F.filter(legs_col, lambda l: (l["asset"] == asset) & (l["credit"] == F.lit(credit)))
        return F.aggregate(picked, zero, lambda acc, l: (acc + F.abs(l["amount"])).cast(T.DecimalType(38, 4)))

    return F.transform(
        F.array_distinct(F.transform(legs_col, lambda l: l["asset"])),
        lambda a: F.struct(a.alias("asset"), total(a, True).alias("credit_total"), total(a, False).alias("debit_total")),
    )


def leg_balance(staged: DataFrame) -> DataFrame:
    """One row per staged instruction and asset: totals and whether they balance."""
    per_asset = staged.select("client_transaction_id", "target_account_id", F.explode(leg_totals(F.col("legs"))).alias("t"))
    return per_asset.select(
        "client_transaction_id",
        "target_account_id",
        F.col("t.asset").alias("asset"),
        F.col("t.credit_total").alias("credit_total"),
        F.col("t.debit_total").alias("debit_total"),
        (F.col("t.credit_total") == F.col("t.debit_total")).alias("balanced"),
    )
