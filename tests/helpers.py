"""Shared test helpers: a DuckDB view over a table folder and result comparison."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os

import duckdb
import numpy as np
import pandas as pd


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with one view per Parquet table in ``folder``."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(f"{folder}/*.parquet"):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, dt.date) and not isinstance(v, dt.datetime):
        return dt.datetime.combine(v, dt.time())
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime()
    if isinstance(v, np.ndarray):
        return tuple(_norm(x) for x in v.tolist())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, bool):
        return v
    if hasattr(v, "item"):
        return v.item()
    return v


def rows_of(pdf: pd.DataFrame, columns: list[str]) -> list[tuple]:
    pdf = pdf[columns]
    out = []
    for rec in pdf.itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _key(row):
    return tuple((x is None, "" if x is None else (str(type(x)), x)) for x in row)


def _close(a, b, tol):
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        return abs(float(a) - float(b)) <= tol * max(1.0, abs(float(a)), abs(float(b)))
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    return a == b


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, tol: float = 1e-9) -> None:
    """Compare two results as multisets of rows, columns by name."""
    assert list(actual.columns) == list(expected.columns), (actual.columns, expected.columns)
    cols = list(expected.columns)
    a = sorted(rows_of(actual, cols), key=_key)
    e = sorted(rows_of(expected, cols), key=_key)
    assert len(a) == len(e), f"{len(a)} rows != {len(e)} rows"
    for x, y in zip(a, e):
        assert _close(x, y, tol), f"{x} != {y}"


def check_against_sql(spark_df, folder: str, sql: str, tol: float = 1e-9) -> None:
    expected = duck(folder).execute(sql).df()
    actual = spark_df.toPandas()
    assert_same_rows(actual, expected, tol)


def joined_columns(df):
    """Names of the columns that rows carry into each join of ``df``'s optimized plan."""

    def below(plan):
        yield plan
        children = plan.children()
        for i in range(children.size()):
            yield from below(children.apply(i))

    joins = [p for p in below(df._jdf.queryExecution().optimizedPlan()) if p.nodeName() == "Join"]
    sides = [join.children().apply(i).output() for join in joins for i in (0, 1)]
    return {side.apply(i).name() for side in sides for i in range(side.size())}
