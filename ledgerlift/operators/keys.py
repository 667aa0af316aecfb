"""Key-based selection: product rows, orphans, eligibility, pending and retry.

Membership tests are semi and anti joins on equality keys, never ``IN``
subqueries (a NULL in a ``NOT IN`` list empties the result) and never a
nested loop over arrays: array membership is answered by exploding the
distinct lists once and joining on the element.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, functions as F



def distinct_keys(df: DataFrame, column: str, name: str = "_key") -> DataFrame:
    """Distinct non-NULL values of one column, renamed.

    There may be as many as rows, so joins don't broadcast them.  Each task hashes
    its share of them instead, and the rows matched with them, which may be wide
    or mostly of one key, needn't be sorted.
    """
    return df.select(F.col(column).alias(name)).filter(F.col(name).isNotNull()).distinct().hint("shuffle_hash")


def join_product_rows(accounts: DataFrame, params: DataFrame) -> DataFrame:
    """Pair accounts with one product's parameter rows (inner, exact text)."""
    return accounts.join(params, accounts["id"] == params["account_id"], "inner")


def flag_by_key(df: DataFrame, column: str, known: DataFrame, known_column: str, flag: str = "matched") -> DataFrame:
    """Add a boolean: is the row's key among the known keys?

    The known side is reduced to distinct keys first, so repeated keys never
    multiply rows; NULL keys are never matched.
    """
    keys = distinct_keys(known, known_column, "_known").withColumn("_hit", F.lit(True))
    joined = df.join(keys, df[column] == keys["_known"], "left")
    return joined.withColumn(flag, F.coalesce(F.col("_hit"), F.lit(False))).drop("_known", "_hit")


def flag_by_any_element(
    df: DataFrame, array_column: str, known: DataFrame, known_column: str, flag: str = "matched"
) -> DataFrame:
    """Add a boolean: does any element of the row's list equal a known key?

    Each distinct list is exploded once and semi-joined to the known keys; the
    matching lists are joined back by their exact JSON text.  Every input row
    gives exactly one output row; NULL or empty lists are never matched.
    """
    list_key = F.to_json(F.col(array_column))
    lists = df.select(list_key.alias("_list"), F.col(array_column).alias("_arr")).dropDuplicates(["_list"])
    elements = lists.select("_list", F.explode("_arr").alias("_elem"))
    keys = distinct_keys(known, known_column, "_elem")
    hits = elements.join(keys, "_elem", "left_semi").select("_list").distinct().withColumn("_hit", F.lit(True))
    joined = df.withColumn("_list", list_key).join(hits.hint("merge"), "_list", "left")
    return joined.withColumn(flag, F.coalesce(F.col("_hit"), F.lit(False))).drop("_list", "_hit")


def select_by_any_element(df: DataFrame, array_column: str, known: DataFrame, known_column: str) -> DataFrame:
    """Rows with at least one list element among the known keys, never multiplied."""
    return flag_by_any_element(df, array_column, known, known_column, "_ok").filter("_ok").drop("_ok")


def keep_known(df: DataFrame, column: str, known: DataFrame, known_column: str) -> DataFrame:
    """Rows whose key is among the known keys (left semi join)."""
    keys = distinct_keys(known, known_column)
    return df.join(keys, df[column] == keys["_key"], "left_semi")


def drop_known(df: DataFrame, column: str, known: DataFrame, known_column: str) -> DataFrame:
    """Rows whose key is NULL or not among the known keys (left anti join)."""
    keys = distinct_keys(known, known_column)
    return df.join(keys, df[column] == keys["_key"], "left_anti")


def except_keys(df: DataFrame, column: str, other: DataFrame, other_column: str) -> DataFrame:
    """Distinct values of a column absent from another column (EXCEPT DISTINCT)."""
    return df.select(column).subtract(other.select(F.col(other_column).alias(column)))


def map_product_codes(accounts: DataFrame, lookup: DataFrame, as_of: str | dt.date) -> DataFrame:
    """Attach the product and version of the latest lookup row valid at ``as_of``.

    Rows sharing the latest ``valid_from`` are broken by the greatest product,
    then version, so the choice never depends on row order.  The lookup is
    reduced to one winner per code before the join.
    """
    valid = lookup.filter(F.col("valid_from") <= F.lit(str(as_of)).cast("date"))
    winners = valid.groupBy(F.col("legacy_product_code").alias("_code")).agg(
        F.max(F.struct("valid_from", "product", "smart_contract_version_id")).alias("_w")
    )
    joined = accounts.join(winners, accounts["legacy_product_code"] == winners["_code"], "left")
    return joined.select(
        *[accounts[c] for c in accounts.columns],
        F.col("_w.product").alias("product"),
        F.col("_w.smart_contract_version_id").alias("mapped_version"),
        F.col("_w").isNotNull().alias("mapped"),
    )
