"""Row comparison helpers for the tests."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

TABLES = ("feature_train", "feature_test", "feature_csv_lines")


def duck_rows(sf_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{sf_dir}/{t}.parquet')")
    cur = con.execute(sql)
    return [d[0] for d in cur.description], cur.fetchall()


def norm(v):
    if isinstance(v, float) and math.isnan(v):
        return ("nan",)
    if isinstance(v, decimal.Decimal):
        return int(v) if v == v.to_integral_value() else float(v)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def sort_key(row):
    out = []
    for v in row:
        if isinstance(v, float):
            out.append((1, float(f"{v:.4g}") if math.isfinite(v) else str(v)))
        elif v is None:
            out.append((0, ""))
        else:
            out.append((2, str(v)))
    return out


def close(a, b) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        if isinstance(a, tuple) or isinstance(b, tuple):
            return a == b
        if math.isinf(a) or math.isinf(b):
            return a == b
        return math.isclose(a, b, rel_tol=2e-6, abs_tol=1e-9)
    return a == b


def assert_same_rows(rows, names, expected_rows, expected_names, ordered=False):
    assert [n.lower() for n in names] == [n.lower() for n in expected_names]
    a = [tuple(norm(v) for v in r) for r in rows]
    b = [tuple(norm(v) for v in r) for r in expected_rows]
    assert len(a) == len(b), f"{len(a)} rows, expected {len(b)}"
    if not ordered:
        a, b = sorted(a, key=sort_key), sorted(b, key=sort_key)
    for ra, rb in zip(a, b):
        assert len(ra) == len(rb) and all(close(x, y) for x, y in zip(ra, rb)), f"{ra} != {rb}"
