"""Join the tables of a comparison spec left to right."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, functions as F

from ledgerlift.operators.conform import rename_columns


@dataclass(frozen=True)
class ChainStep:
    """Join ``table`` on ``left_key`` = ``right_key`` with join type ``how``.

    ``renames`` are applied to the table first.  Keys compare as text.
    """

    table: DataFrame
    left_key: str
    right_key: str
    how: str = "left"
    renames: Sequence[tuple[str, str]] = ()


def join_chain(first: DataFrame, steps: Sequence[ChainStep]) -> DataFrame:
    """Join left to right; on a name clash the later table's column wins.

    Clashing columns are dropped from the running result before each join,
    so the later value is kept even when it is NULL.  A same-named key is
    joined as one column.
    """
    out = first
    for step in steps:
        right = rename_columns(step.table, step.renames)
        same_key = step.left_key == step.right_key
        clash = [c for c in out.columns if c in right.columns and not (same_key and c == step.left_key)]
        if step.left_key in clash:
            raise ValueError(f"join key {step.left_key!r} would be replaced by a later column")
        out = out.drop(*clash)
        if same_key:
            order = out.columns + [c for c in right.columns if c != step.right_key]
            out = out.withColumn(step.left_key, F.col(step.left_key).cast("string"))
            right = right.withColumn(step.right_key, F.col(step.right_key).cast("string"))
            out = out.join(right, on=[step.left_key], how=step.how).select(*order)
        else:
            out = out.join(right, out[step.left_key].cast("string") == right[step.right_key].cast("string"), step.how)
    return out
