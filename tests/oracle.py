"""Compare a Spark job's result with DuckDB reference SQL over the same Parquet tables."""

from __future__ import annotations

import datetime
import math
import os

import duckdb

TABLES = ["txn_train", "txn_test", "ident_train", "ident_test", "member_scores", "score_template"]


def duck(folder: str):
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 4) + 0.0
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def normalise(rows, columns):
    out = [tuple(_norm(r[c] if isinstance(r, dict) else r[i]) for i, c in enumerate(columns)) for r in rows]
    return sorted(out, key=lambda t: tuple((x is None, str(type(x)), x if x is not None else 0) for x in t))


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-7, abs_tol=1e-9)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=1e-7, abs_tol=1e-9)
    return a == b


def _raw(rows, columns):
    return [tuple(_raw_value(r[c]) for c in columns) for r in rows]


def _raw_value(v):
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "item"):
        return v.item()
    return v


def _key(t):
    return tuple((x is None, str(type(x)), round(x, 4) if isinstance(x, float) else (x if x is not None else 0))
                 for x in t)


def compare(spark_df, sql: str, folder: str):
    """Return (spark rows, duckdb rows) sorted alike, with floats kept for a tolerant comparison."""
    cols = spark_df.columns
    got = sorted(_raw([r.asDict() for r in spark_df.collect()], cols), key=_key)
    rel = duck(folder).sql(sql)
    names = rel.columns
    want = sorted(_raw([dict(zip(names, r)) for r in rel.fetchall()], cols), key=_key)
    return got, want


def assert_same(got, want):
    """Equal row counts and, row by row, equal values (floats to a relative 1e-7)."""
    assert len(got) == len(want)
    for g, w in zip(got, want):
        assert len(g) == len(w)
        assert all(_close(a, b) for a, b in zip(g, w)), (g, w)
