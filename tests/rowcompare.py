"""Row comparison helpers: multiset equality with float tolerance, and DuckDB reference runs."""

from __future__ import annotations

import math
import os


def _plain(v):
    import datetime as dt
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, dict):
        return tuple(_plain(x) for x in v.values())
    if isinstance(v, tuple) and hasattr(v, "__fields__"):
        return tuple(_plain(x) for x in v)
    return v


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6) if abs(v) < 1e6 else float(f"{v:.12g}")
    if isinstance(v, (bytes, bytearray)):
        return bytes(v)
    return v


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6)
    if hasattr(a, "__float__") and hasattr(b, "__float__") and not isinstance(a, (str, bytes)):
        try:
            return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-6)
        except (TypeError, ValueError):
            return a == b
    return a == b


def _key(row):
    return tuple((v is None, str(type(v)), _norm(v)) if not isinstance(v, float)
                 else (False, "num", round(v, 2)) for v in row)


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Multiset equality of rows, with a relative tolerance on floating-point values."""
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    actual = [tuple(_plain(v) for v in r) for r in actual]
    expected = [tuple(_plain(v) for v in r) for r in expected]
    a = sorted(actual, key=_key)
    e = sorted(expected, key=_key)
    for ra, re_ in zip(a, e):
        assert len(ra) == len(re_)
        for x, y in zip(ra, re_):
            if x is None or y is None:
                assert x is None and y is None, (ra, re_)
            else:
                assert _close(x, y), (ra, re_)


def duckdb_rows(sql: str, tables_dir: str) -> list[tuple]:
    import duckdb
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for f in os.listdir(tables_dir):
        if f.endswith(".parquet"):
            name = f[:-len(".parquet")]
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{f}')")
    return [tuple(r) for r in con.execute(sql).fetchall()]


def spark_rows(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def assert_matches_sql(df, sql: str, tables_dir: str) -> None:
    assert_same_rows(spark_rows(df), duckdb_rows(sql, tables_dir))
