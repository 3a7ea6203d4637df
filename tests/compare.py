"""Helpers that compare a Spark result with a reference DuckDB statement."""

import math

import duckdb
import pandas as pd

TABLES = ["effort_responses", "ad_spend_export", "site_cancellations", "survey_waves"]


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            v = v.item()
        except Exception:
            pass
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime()
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, str(round(v, 6)) if isinstance(v, float) else str(v)) for v in row)


def rows_of(df: pd.DataFrame, columns):
    out = []
    for rec in df[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return sorted(out, key=_key)


def close(a, b, tol=1e-6):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=tol, abs_tol=tol)
    if hasattr(a, "isoformat") and hasattr(b, "isoformat"):
        sa, sb = str(a)[:19], str(b)[:19]
        sa, sb = (sa + " 00:00:00")[:19], (sb + " 00:00:00")[:19]
        return sa == sb
    return str(a) == str(b)


def assert_same(spark_df, duck_df: pd.DataFrame, tol=1e-6):
    got = spark_df.toPandas()
    columns = list(got.columns)
    assert sorted(columns) == sorted(duck_df.columns), (columns, list(duck_df.columns))
    g, w = rows_of(got, columns), rows_of(duck_df, columns)
    assert len(g) == len(w), f"{len(g)} rows, expected {len(w)}"
    for i, (a, b) in enumerate(zip(g, w)):
        for c, x, y in zip(columns, a, b):
            assert close(x, y, tol), f"row {i} column {c}: {x!r} != {y!r}\n{a}\n{b}"


def duck(data_dir: str):
    """A DuckDB connection with the survey tables of a folder as views."""
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con
