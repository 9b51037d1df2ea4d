"""Compare a Spark DataFrame with a DuckDB statement over the same tables."""

from __future__ import annotations

import glob
import os

import duckdb
import numpy as np
import pandas as pd


def duckdb_frame(base_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(base_dir, "*.parquet")):
        name = os.path.splitext(os.path.basename(path))[0]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.sql(sql).to_arrow_table().to_pandas(date_as_object=True)


def _cell(v):
    if v is None or v is pd.NaT:
        return None
    if isinstance(v, (list, tuple, np.ndarray)):
        return "[" + ",".join(str(_cell(x)) for x in list(v)) + "]"
    if isinstance(v, (bool, np.bool_)):
        return str(bool(v))
    if isinstance(v, (int, np.integer)):
        return str(int(v))
    if isinstance(v, (float, np.floating)):
        if np.isnan(v):
            return None
        return f"{round(float(v), 6) + 0.0:.6f}"
    if isinstance(v, pd.Timestamp) or hasattr(v, "tzinfo") and hasattr(v, "hour"):
        ts = pd.Timestamp(v)
        if ts.tzinfo is not None:
            ts = ts.tz_convert("UTC").tz_localize(None)
        return ts.isoformat(sep=" ")
    if hasattr(v, "isoformat"):
        return v.isoformat()
    return str(v)


def _normalise(df: pd.DataFrame, columns: list[str]) -> pd.DataFrame:
    out = pd.DataFrame({c: [_cell(v) for v in df[c].astype(object).tolist()] for c in columns},
                       columns=columns)
    out = out.fillna("<null>").astype(str)
    return out.sort_values(columns).reset_index(drop=True)


def spark_frame(df) -> pd.DataFrame:
    rows = df.collect()
    return pd.DataFrame([r.asDict() for r in rows], columns=df.columns)


def assert_same(spark_df, base_dir: str, sql: str) -> int:
    """Assert equal row multisets (doubles to six places); returns the row count."""
    got = spark_frame(spark_df)
    want = duckdb_frame(base_dir, sql)
    assert list(want.columns) == list(got.columns), (list(got.columns), list(want.columns))
    cols = list(got.columns)
    a, b = _normalise(got, cols), _normalise(want, cols)
    assert len(a) == len(b), f"row counts differ: spark {len(a)} vs reference {len(b)}"
    diff = (a != b).any(axis=1)
    if diff.any():
        i = int(np.argmax(diff.values))
        raise AssertionError(f"first differing row {i}:\nspark     {a.iloc[i].to_dict()}\n"
                             f"reference {b.iloc[i].to_dict()}")
    return len(a)
