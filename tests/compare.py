"""Compare a Spark job's rows with its reference SQL run by DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
from collections import Counter

import duckdb

TABLES = (
    "dt_result", "dt_test", "dt_sample", "rt_analyte", "method_group_members", "dt_action_level_parameter",
    "unit_factors", "dt_location", "dt_coordinate", "dt_subfacility", "report_requests", "standing_requests",
)


def duck(source: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{source}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return v.normalize() if v == v else v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "asDict"):
        return tuple((k, _norm(x)) for k, x in v.asDict().items())
    if isinstance(v, dict):
        return tuple((k, _norm(x)) for k, x in v.items())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def spark_rows(df) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in df.collect())


def duck_rows(con, sql: str) -> tuple[list[str], Counter]:
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, Counter(tuple(_norm(v) for v in row) for row in rel.fetchall())


def diff(df, con, sql: str, show: int = 5) -> str | None:
    """None when equal as multisets with the same column names, else a short report."""
    cols, expected = duck_rows(con, sql)
    if list(df.columns) != cols:
        return f"columns differ: spark={df.columns} sql={cols}"
    got = spark_rows(df)
    if got == expected:
        return None
    missing = list((expected - got).elements())[:show]
    extra = list((got - expected).elements())[:show]
    return (
        f"rows differ: spark={sum(got.values())} sql={sum(expected.values())}\n"
        f"  only in sql: {missing}\n  only in spark: {extra}"
    )
