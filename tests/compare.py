"""Order-insensitive comparison of a Spark result with reference rows.

Both sides are compared as plain Python values, so null and NaN stay distinct.
"""

from __future__ import annotations

import datetime as dt
import math


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if hasattr(v, "asDict"):
        return _norm(v.asDict(recursive=True))
    if isinstance(v, dict):
        return {k: _norm(x) for k, x in v.items()}
    if isinstance(v, (list, tuple)):
        return [_norm(x) for x in v]
    if isinstance(v, bytearray):
        return bytes(v)
    return v


def _close(a, b, rel: float) -> bool:
    if isinstance(a, bool) or isinstance(b, bool):
        return a == b
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return a == b or abs(a - b) <= rel * max(1.0, abs(a), abs(b))
    if isinstance(a, dict) and isinstance(b, dict):
        return a.keys() == b.keys() and all(_close(a[k], b[k], rel) for k in a)
    if isinstance(a, list) and isinstance(b, list):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    if isinstance(a, dt.datetime) and type(b) is dt.date:
        return a.date() == b
    if isinstance(b, dt.datetime) and type(a) is dt.date:
        return b.date() == a
    return a == b


def _sort_key(row, idx):
    return tuple((row[i] is None, str(row[i])) for i in idx)


def assert_same(spark_df, con, sql: str, key: list[str], rel: float = 1e-9) -> None:
    """Spark rows equal the rows of ``sql`` on DuckDB connection ``con``."""
    cur = con.execute(sql)
    ref_cols = [d[0] for d in cur.description]
    ref = [[_norm(v) for v in r] for r in cur.fetchall()]
    got_cols = spark_df.columns
    got = [[_norm(v) for v in r] for r in spark_df.collect()]
    assert got_cols == ref_cols, (got_cols, ref_cols)
    assert len(got) == len(ref), (len(got), len(ref))
    idx = [got_cols.index(k) for k in key]
    got.sort(key=lambda r: _sort_key(r, idx))
    ref.sort(key=lambda r: _sort_key(r, idx))
    for g, r in zip(got, ref):
        for c, a, b in zip(got_cols, g, r):
            assert _close(a, b, rel), f"{c}: {a!r} != {b!r} at key {[g[i] for i in idx]}"
