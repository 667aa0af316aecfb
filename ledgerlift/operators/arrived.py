"""What the core received: balances, transfers and accounts against what was sent.

Sent and received rows are tagged, put into one table and aggregated by key, so
a comparison takes one shuffle, NULL keys equal each other and a hot key combines
before it is moved.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, functions as F

from ledgerlift.functions.numbers import parse_amount
from ledgerlift.operators.messages import absolute_amount
from ledgerlift.operators.postings import COMMERCIAL_BANK_MONEY, COMMITTED

BALANCE_KEY = ("account_id", "account_address", "denomination")


def opening_balances(staged: DataFrame, reported: DataFrame) -> DataFrame:
    """Compare opening legs with the latest balance of each account, address and currency.

    ``staged`` has the legs of each posting and its target account, ``reported``
    the balance rows of the core.  Redelivered balances change nothing, as only
    the latest by value time counts; ties go to the greatest event and balance ids.
    """
    legs = staged.select("target_account_id", F.explode("legs").alias("leg")).filter(
        (F.col("leg.asset") == COMMERCIAL_BANK_MONEY) & (F.col("leg.account_id") == F.col("target_account_id"))
    )
    signed = F.abs("leg.amount") * F.when(F.col("leg.credit"), 1).otherwise(-1)
    latest = F.struct(F.col("value_time").try_cast("timestamp").alias("at"), "event_id", "id", F.col("amount").alias("text"))
    sent = legs.select(*[F.col(f"leg.{k}").alias(k) for k in BALANCE_KEY], signed.cast("decimal(38,4)").alias("sent"))
    received = reported.filter((F.col("asset") == COMMERCIAL_BANK_MONEY) & (F.col("phase") == COMMITTED)).select(
        *BALANCE_KEY, latest.alias("state")
    )
    compared = sent.unionByName(received, allowMissingColumns=True).groupBy(*BALANCE_KEY).agg(
        F.sum("sent").cast("decimal(38,4)").alias("expected"), F.max("state").alias("state")
    )
    actual = parse_amount(F.col("state.text"), "decimal(38,4)")
    difference = (F.col("actual") - F.col("expected")).try_cast("decimal(38,4)")
    status = (
        F.when(F.col("state").isNull(), "missing_in_core")
        .when(F.col("expected").isNull(), "unexpected_in_core")
        .when(F.col("difference") == 0, "equal")
        .otherwise("different")
    )
    return compared.withColumn("actual", actual).withColumn("difference", difference).select(
        *BALANCE_KEY, "expected", "actual", "difference", status.alias("status")
    )


REPLY_KEY = ("client_batch_id", "client_transaction_id")


def replayed_transfers(transfers: DataFrame, accepted: DataFrame, refused: DataFrame) -> DataFrame:
    """Per account and currency, how many transfers and how much money the core accepted.

    A reply belongs to a transfer with the same batch and transaction id.  Replies
    are reduced to one row per such key, or key and amount, before they meet the
    transfers, so redelivered ones neither multiply rows nor count twice.
    An acceptance outweighs any refusal.
    """
    keyed = lambda df, *more: df.select(*REPLY_KEY, *more).dropna(subset=list(REPLY_KEY))
    answers = (
        keyed(accepted, F.lit(True).alias("taken"))
        .unionByName(keyed(refused, F.lit(False).alias("taken")))
        .groupBy(*REPLY_KEY)
        .agg(F.max("taken").alias("taken"))
    )
    amounts = keyed(accepted, absolute_amount(F.col("amount")).alias("sent")).dropna().distinct().withColumn("agrees", F.lit(True))
    sent = transfers.select("target_account_id", "denomination", *REPLY_KEY, absolute_amount(F.col("amount")).alias("sent"))
    judged = sent.join(answers, list(REPLY_KEY), "left").join(amounts, [*REPLY_KEY, "sent"], "left")
    taken, amount = F.coalesce("taken", F.lit(False)), F.coalesce("sent", F.lit(0))
    total = lambda value: F.coalesce(F.sum(value), F.lit(0)).cast("decimal(38,2)")
    return judged.groupBy("target_account_id", "denomination").agg(
        F.count("*").alias("transfers"),
        F.count_if(taken).alias("accepted"),
        F.count_if(~F.col("taken")).alias("rejected"),
        F.count_if(F.col("taken").isNull()).alias("unanswered"),
        total(amount).alias("sent_amount"),
        total(F.when(taken, amount)).alias("accepted_amount"),
        F.count_if(taken & F.col("agrees").isNull()).alias("amount_differs"),
    )


def steps_reached(keys: DataFrame, steps: Mapping[str, DataFrame], failures: DataFrame) -> DataFrame:
    """For each distinct key, which ``steps`` hold it and the first that doesn't.

    Every frame has the key in ``account_id``.  ``failures`` also has a ``status``
    and ``at``, by which the latest is told.  NULL keys count for nothing.
    """
    tagged = keys.select("account_id", F.lit("").alias("step"))
    for name, frame in steps.items():
        tagged = tagged.unionByName(frame.select("account_id", F.lit(name).alias("step")))
    tagged = tagged.unionByName(failures.select("account_id", F.struct("at", "status").alias("failure")), allowMissingColumns=True)
    reached = lambda name: F.coalesce(F.bool_or(F.col("step") == name), F.lit(False))
    out = tagged.filter("account_id is not null").groupBy("account_id").agg(
        reached("").alias("_known"), *[reached(name).alias(name) for name in steps], F.max("failure")["status"].alias("last_failure")
    )
    stopped: Column = F.coalesce(*[F.when(~F.col(name), F.lit(name)) for name in steps])
    return out.filter("_known").select("account_id", *steps, stopped.alias("stopped_at"), "last_failure")
