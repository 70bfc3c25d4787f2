"""Comparison of Spark results with DuckDB expected-result SQL."""

from __future__ import annotations

import decimal
import math
import os

import duckdb

PROJECT_TABLES = ("road_edges", "weather_payloads", "traffic_readings", "dim_lieu", "fait_embouteillage")


def duck(root: str):
    con = duckdb.connect()
    for t in PROJECT_TABLES:
        path = os.path.join(root, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def run_sql(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duck(root)
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    return v


def _key(row):
    return tuple((v is None, str(type(v) in (int, float)), v if v is not None else 0) for v in row)


def same_value(a, b, rel=1e-9) -> bool:
    a, b = _norm(a), _norm(b)
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-9)
    return a == b


def assert_same_rows(spark_rows, spark_cols, ref_cols, ref_rows, ordered=False):
    assert list(spark_cols) == list(ref_cols), (spark_cols, ref_cols)
    got = [tuple(_norm(v) for v in r) for r in spark_rows]
    exp = [tuple(_norm(v) for v in r) for r in ref_rows]
    assert len(got) == len(exp), (len(got), len(exp))
    if not ordered:
        got = sorted(got, key=_key)
        exp = sorted(exp, key=_key)
    for g, e in zip(got, exp):
        assert all(same_value(x, y) for x, y in zip(g, e)), (g, e)
