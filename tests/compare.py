"""Helpers to compare a Spark result with a plain-SQL statement run by DuckDB."""

from __future__ import annotations

import datetime
import decimal
import math
import os

import duckdb
import pandas as pd

RAW_VIEWS = (
    "order_headers",
    "order_items",
    "order_payments",
    "order_reviews",
    "customers",
    "sellers",
    "products",
)


def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


def folder(name: str) -> str:
    return os.path.join(data_dir(), name)


def duckdb_rows(sql: str, data_folder: str) -> pd.DataFrame:
    con = duckdb.connect()
    for view in RAW_VIEWS:
        con.execute(
            f"CREATE VIEW {view} AS SELECT * FROM read_parquet('{data_folder}/{view}.parquet')"
        )
    return con.execute(sql).fetch_df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if v is pd.NaT:
        return None
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, datetime.date) and not isinstance(v, datetime.datetime):
        return datetime.datetime(v.year, v.month, v.day)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return v.item()
        except (ValueError, AttributeError):
            return v
    return v


def _key(row):
    return tuple((v is None, "" if v is None else (round(v, 6) if isinstance(v, float) else str(v))) for v in row)


def normalized_rows(rows, columns=None):
    out = []
    for r in rows:
        out.append(tuple(_norm(v) for v in r))
    return sorted(out, key=_key)


def spark_rows(df):
    return normalized_rows([tuple(r) for r in df.collect()])


def pandas_rows(pdf: pd.DataFrame):
    pdf = pdf.astype(object).where(pd.notna(pdf), None)
    return normalized_rows([tuple(r) for r in pdf.itertuples(index=False, name=None)])


def _close(a, b):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
        except (TypeError, ValueError):
            return False
    if hasattr(a, "isoformat") and hasattr(b, "isoformat"):
        return str(a)[:26] == str(b)[:26] or a == b
    return a == b


def assert_same_rows(actual, expected, label=""):
    assert len(actual) == len(expected), f"{label}: {len(actual)} rows, expected {len(expected)}"
    for i, (a, e) in enumerate(zip(actual, expected)):
        assert len(a) == len(e), f"{label}: row width {len(a)} vs {len(e)}"
        for j, (x, y) in enumerate(zip(a, e)):
            assert _close(x, y), f"{label}: row {i} column {j}: {x!r} != {y!r}\n{a}\n{e}"


def assert_matches_sql(df, sql: str, data_folder: str, label: str = ""):
    expected = pandas_rows(duckdb_rows(sql, data_folder))
    actual = spark_rows(df)
    assert_same_rows(actual, expected, label)
