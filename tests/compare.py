"""Comparing Spark results with DuckDB reference SQL as multisets of rows."""

from __future__ import annotations

import datetime
import math
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd

TABLES = ("api_responses", "creature_info", "creature_base_stats", "creature_moves",
          "creature_generations", "creature_habitats", "load_manifest")


def duckdb_result(folder: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = Path(folder) / f"{t}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm_value(v):
    if v is None or v is pd.NaT:
        return None
    if isinstance(v, np.generic):
        v = v.item()
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, (str, bytes, bool, int)):
        return v
    if isinstance(v, (pd.Timestamp, datetime.datetime)):
        ts = pd.Timestamp(v)
        if ts.tzinfo is not None:
            ts = ts.tz_convert("UTC").tz_localize(None)
        return ts.isoformat()
    if hasattr(v, "asDict"):
        return tuple(_norm_value(x) for x in v)
    if isinstance(v, dict):
        return tuple(_norm_value(x) for x in v.values())
    if isinstance(v, np.ndarray):
        return tuple(_norm_value(x) for x in v.tolist())
    if isinstance(v, (list, tuple)):
        return tuple(_norm_value(x) for x in v)
    if pd.isna(v):
        return None
    return v


def rows(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in df[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm_value(v) for v in rec))
    return sorted(out, key=lambda r: tuple((x is not None, str(x)) for x in r))


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    cols = df.columns
    data = [tuple(_norm_value(v) for v in r) for r in df.collect()]
    return cols, sorted(data, key=lambda r: tuple((x is not None, str(x)) for x in r))


def assert_same(spark_df, folder: str, sql: str) -> int:
    cols, got = spark_rows(spark_df)
    want = rows(duckdb_result(folder, sql), cols)
    assert len(got) == len(want), f"row counts differ: spark {len(got)} vs reference {len(want)}"
    for g, w in zip(got, want):
        assert g == w, f"first difference: spark {g} vs reference {w}"
    return len(got)
