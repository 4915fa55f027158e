"""Compare a Spark result with rows from a reference query, as multisets."""

from __future__ import annotations

import datetime as dt
import decimal
import math


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, float) and math.isnan(v):
        return None
    return v


def _key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, f"{v:.6e}"))
        elif isinstance(v, (dt.date, dt.datetime)):
            out.append((1, v.isoformat()))
        else:
            out.append((1, str(v)))
    return out


def _close(a, b, rel=1e-9, abs_=1e-9):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return a == b


def rows_of_spark(df):
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def rows_of_duck(con, sql, columns):
    rel = con.sql(sql)
    names = [d[0] for d in rel.description]
    missing = set(columns) - set(names)
    assert not missing, f"reference SQL lacks columns {missing}"
    idx = [names.index(c) for c in columns]
    return [tuple(_norm(r[i]) for i in idx) for r in rel.fetchall()]


def assert_same_rows(got, want, rel=1e-9):
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    got_s, want_s = sorted(got, key=_key), sorted(want, key=_key)
    for g, w in zip(got_s, want_s):
        assert len(g) == len(w)
        assert all(_close(a, b, rel) for a, b in zip(g, w)), f"row {g} != expected {w}"
