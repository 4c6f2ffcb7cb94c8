"""Row-set comparison of Spark results with the results of DuckDB SQL."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

TABLES = ("trip_records", "landed_files", "zone_lookup")


def duck_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, str(type(x).__name__), str(x)) for x in row)


def same_value(a, b) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        return math.isclose(float(a), float(b), rel_tol=1e-12, abs_tol=1e-12)
    return a == b


def assert_same_rows(spark_rows: list[tuple], duck_rows_: list[tuple], context: str = "") -> None:
    left = sorted((tuple(_norm(v) for v in r) for r in spark_rows), key=_key)
    right = sorted((tuple(_norm(v) for v in r) for r in duck_rows_), key=_key)
    assert len(left) == len(right), f"{context}: {len(left)} rows vs {len(right)} expected rows"
    for i, (a, b) in enumerate(zip(left, right)):
        assert len(a) == len(b), f"{context}: row width {len(a)} vs {len(b)}"
        for j, (x, y) in enumerate(zip(a, b)):
            assert same_value(x, y), f"{context}: row {i} col {j}: {x!r} != {y!r}\n{a}\n{b}"
