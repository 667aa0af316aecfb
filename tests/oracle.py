"""Compare a Spark result with DuckDB SQL over the same parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import json
import math
import os
from collections import Counter

import duckdb


def duck_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW \"{name}\" AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _drop_nulls(v):
    if isinstance(v, str) and v[:1] in "[{":
        try:
            return _drop_nulls(json.loads(v))
        except ValueError:
            return v
    if isinstance(v, float) and v == int(v):
        return int(v)
    if isinstance(v, dict):
        return {k: _drop_nulls(x) for k, x in v.items() if x is not None}
    if isinstance(v, list):
        return [_drop_nulls(x) for x in v]
    return v


def norm(v, parse_json: bool = False):
    """Canonical, hashable form of a value from either engine."""
    if v is None:
        return None
    if parse_json and isinstance(v, dict):
        return json.dumps(_drop_nulls(v), sort_keys=True, default=str)
    if parse_json and isinstance(v, str):
        try:
            parsed = json.loads(v)
        except ValueError:
            return v
        return json.dumps(_drop_nulls(parsed), sort_keys=True, default=str, allow_nan=True)
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, int):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, dict):
        return tuple(sorted((str(k), norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return tuple(sorted((str(k), norm(x)) for k, x in v.asDict().items()))
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def multiset(rows, columns, json_columns=()):
    idx = [i for i, c in enumerate(columns)]
    return Counter(
        tuple(norm(r[i], parse_json=columns[i] in json_columns) for i in idx) for r in rows
    )


def assert_same(spark_df, folder: str, sql: str, json_columns=(), ignore=()):
    """Assert equal column names and equal row multisets."""
    s_cols = spark_df.columns
    d_cols, d_rows = duck_rows(folder, sql)
    assert [c.lower() for c in s_cols] == [c.lower() for c in d_cols], (s_cols, d_cols)
    keep = [i for i, c in enumerate(s_cols) if c not in ignore]
    names = [s_cols[i] for i in keep]
    s_rows = [tuple(r[i] for i in keep) for r in spark_df.collect()]
    d_rows = [tuple(r[i] for i in keep) for r in d_rows]
    left = multiset(s_rows, names, json_columns)
    right = multiset(d_rows, names, json_columns)
    if left != right:
        only_s = list((left - right).items())[:5]
        only_d = list((right - left).items())[:5]
        raise AssertionError(
            f"rows differ: spark={sum(left.values())} duck={sum(right.values())}\n"
            f"only in spark: {only_s}\nonly in duckdb: {only_d}"
        )
