"""Helpers to compare a DataFrame with expected rows or with DuckDB SQL."""

from __future__ import annotations

import contextlib
import datetime as dt
import io
import math

import duckdb

TABLES = ["tickers", "quote_payloads", "stock_prices", "predicted_prices", "predicted_intervals", "calc_history"]


def _norm(v, places):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, places) + 0.0
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, places)) for k, x in v.items()))
    if isinstance(v, list):
        return tuple(_norm(x, places) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x) if not isinstance(x, tuple) else (False, "t", str(x)) for x in row)


def normalise(rows, places=6):
    out = [tuple(_norm(v, places) for v in r) for r in rows]
    return sorted(out, key=_key)


def rows_of(df):
    return [tuple(r) for r in df.collect()]


def _same(a, b, places):
    """Equal, where floats may differ by one in the last place kept: rounding can go either way."""
    if isinstance(a, float) and isinstance(b, float):
        return abs(a - b) < 1.5 * 10**-places or a == b
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_same(x, y, places) for x, y in zip(a, b))
    return a == b


def assert_rows_equal(got, expected, places=6):
    a, b = normalise(got, places), normalise(expected, places)
    assert len(a) == len(b), f"{len(a)} rows, expected {len(b)}"
    for x, y in zip(a, b):
        assert _same(x, y, places), f"row {x} != expected {y}"


def duckdb_rows(base_dir: str, sql: str, columns: list[str]):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base_dir}/{t}.parquet')")
    names = ', '.join(f'"{c}"' for c in columns)
    rel = con.execute(f"SELECT {names} FROM ({sql})")
    rows = [tuple(r) for r in rel.fetchall()]
    con.close()
    return rows


def explain_text(df) -> str:
    """The physical plan as ``explain()`` prints it."""
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain()
    return buf.getvalue()
