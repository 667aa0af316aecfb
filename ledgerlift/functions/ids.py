"""Deterministic identifiers.

Message and batch ids are hashes of the run, the attempt and the content,
so a retried task or a rerun of the job repeats exactly the same ids.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def stable_uuid(*parts: Column) -> Column:
    """An md5 of the parts laid out as a UUID (8-4-4-4-12 hex digits)."""
    h = F.md5(F.concat_ws("\u001f", *[F.coalesce(p.cast("string"), F.lit("\u0000")) for p in parts]))
    return F.concat_ws(
        "-",
        F.substring(h, 1, 8),
        F.substring(h, 9, 4),
        F.substring(h, 13, 4),
        F.substring(h, 17, 4),
        F.substring(h, 21, 12),
    )


def run_id_of(execution_id: str) -> str:
    """The run id is the text after the last ':' of an execution id."""
    return execution_id.rsplit(":", 1)[-1]
