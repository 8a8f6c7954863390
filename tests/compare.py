"""Row-set comparison of a Spark result with a DuckDB reference query."""

from __future__ import annotations

import math
from collections import Counter


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        r = round(v, digits)
        return 0.0 if r == 0 else r
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "isoformat"):
        return v.isoformat()
    return v


def normalized_rows(rows, columns, digits: int = 6):
    return Counter(tuple(_norm(r[c], digits) for c in columns) for r in rows)


def spark_rows(df, columns):
    return [r.asDict(recursive=True) for r in df.select(*columns).collect()]


def duck_rows(con, sql, columns):
    rel = con.sql(sql)
    names = rel.columns
    out = []
    for tup in rel.fetchall():
        d = dict(zip(names, tup))
        out.append({c: d[c] for c in columns})
    return out


def assert_same_rows(df, con, sql, digits: int = 6, columns=None):
    columns = columns or df.columns
    got = normalized_rows(spark_rows(df, columns), columns, digits)
    want = normalized_rows(duck_rows(con, sql, columns), columns, digits)
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, {sum(extra.values())} extra; "
        f"missing e.g. {list(missing)[:3]}; extra e.g. {list(extra)[:3]}")
