"""Fold child rows into nested values per parent.

Ordering is fixed inside the aggregate (``sort_array`` over complete
structs), never by sorting before a group-by, so the result does not depend
on partitioning.  ``collect_list`` aggregates partially on the map side; a
parent's children still end in one value because the output is one value.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, functions as F, types as T

from ledgerlift.functions.numbers import MONEY_DECIMAL


def nest_structs(df: DataFrame, parent: str, fields: Sequence[str], name: str) -> DataFrame:
    """One row per parent with its children as a sorted array of structs.

    Structs sort field by field with NULLs first; repeated children are kept.
    """
    return df.groupBy(parent).agg(F.sort_array(F.collect_list(F.struct(*fields))).alias(name))


def nest_records(df: DataFrame, parent: str, fields: Sequence[str], name: str) -> DataFrame:
    """One row per parent with its children as JSON array text and its length."""
    nested = nest_structs(df, parent, fields, "_children")
    return nested.select(
        parent, F.to_json(F.col("_children")).alias(name), F.size("_children").cast("int").alias("n")
    )


def nest_sorted_dates(df: DataFrame, parent: str, date_column: str, name: str) -> DataFrame:
    """Per parent, its non-NULL dates in ascending order as JSON text; repeats kept."""
    dates = df.filter(F.col(date_column).isNotNull())
    return dates.groupBy(parent).agg(
        F.to_json(
            F.transform(F.sort_array(F.collect_list(F.col(date_column))), lambda d: F.date_format(d, "yyyy-MM-dd"))
        ).alias(name)
    )


def nest_map(
    df: DataFrame, parent: str, key_column: Column, value_column: str, name: str, dtype: T.DecimalType = MONEY_DECIMAL
) -> DataFrame:
    """Per parent, a key-to-amount text map summing amounts that share a key.

    Rows whose key is NULL are left out; a parent left with none gets {}.
    Amounts are summed as decimals and printed with their fixed scale, so a
    repeated key never raises and never loses cents.
    """
    keyed = df.select(parent, key_column.alias("_k"), F.col(value_column).try_cast(dtype).alias("_v"))
    per_key = keyed.groupBy(parent, "_k").agg(F.sum("_v").alias("_v"))
    text = F.coalesce(F.col("_v"), F.lit(0).cast(dtype)).cast(T.DecimalType(38, dtype.scale)).cast("string")
    entries = F.collect_list(F.when(F.col("_k").isNotNull(), F.struct(F.col("_k").alias("key"), text.alias("value"))))
    return per_key.groupBy(parent).agg(F.map_from_entries(F.sort_array(entries)).alias(name))


def attach_nested(
    parent_df: DataFrame, parent_key: str, children: DataFrame, child_key: str, fields: Sequence[str], name: str
) -> DataFrame:
    """Left-join each parent row to its sorted child list; [] when it has none.

    Children are folded before the join, so the join sees one row per parent.
    """
    nested = nest_structs(children, child_key, fields, "_nested").withColumnRenamed(child_key, "_pk")
    elem = children.select(F.struct(*fields).alias("s")).schema["s"].dataType
    joined = parent_df.join(nested, parent_df[parent_key] == nested["_pk"], "left")
    empty = F.array().cast(T.ArrayType(elem))
    return joined.drop("_pk").withColumn(name, F.coalesce(F.col("_nested"), empty)).drop("_nested")
