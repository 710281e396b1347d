"""Comparison helpers: run a DuckDB statement over Parquet tables and compare row multisets."""

from __future__ import annotations

import math
import os
from collections import Counter

import duckdb


def duck_rows(sql: str, sf_dir: str, tables: list[str]) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(sf_dir, t)}.parquet')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9)
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


def as_multiset(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def spark_rows(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def _key(row):
    return tuple((0, "") if v is None else (1, repr(round(v, 3)) if isinstance(v, float) else repr(v)) for v in row)


def assert_same_rows(got, expected, rel=1e-9):
    """Same multiset of rows; floats compared with a relative tolerance."""
    assert len(got) == len(expected), (len(got), len(expected))
    if as_multiset(got) == as_multiset(expected):
        return
    for a, b in zip(sorted(got, key=_key), sorted(expected, key=_key)):
        assert len(a) == len(b)
        for x, y in zip(a, b):
            if isinstance(x, float) and isinstance(y, float):
                assert math.isclose(x, y, rel_tol=rel, abs_tol=1e-9), (a, b)
            else:
                assert _norm(x) == _norm(y), (a, b)
