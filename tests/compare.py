"""Compare a Spark job's rows with DuckDB reference SQL over the same snapshot folder."""

from __future__ import annotations

import math

import duckdb
import pandas as pd

from monitrail.schemas import SCHEMAS


def duckdb_rows(root: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in SCHEMAS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
    return con.execute(sql).df()


def _norm_value(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v).hex()
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is None:
            v = v.tz_localize("UTC")
        return int(v.tz_convert("UTC").value // 1000)
    if hasattr(v, "isoformat") and hasattr(v, "year") and hasattr(v, "hour"):
        ts = pd.Timestamp(v)
        if ts.tzinfo is None:
            ts = ts.tz_localize("UTC")
        return int(ts.tz_convert("UTC").value // 1000)
    if hasattr(v, "isoformat") and hasattr(v, "year"):
        ts = pd.Timestamp(v).tz_localize("UTC")
        return int(ts.value // 1000)
    if isinstance(v, (bool,)):
        return bool(v)
    try:
        import numpy as np

        if isinstance(v, np.generic):
            return _norm_value(v.item())
    except ImportError:
        pass
    if isinstance(v, int):
        return int(v)
    return v


def normalized(df: pd.DataFrame) -> list[tuple]:
    rows = []
    for rec in df.itertuples(index=False, name=None):
        out = []
        for v in rec:
            if v is pd.NaT or (not isinstance(v, (bytes, bytearray, str, list, tuple)) and pd.isna(v) if not isinstance(v, (bytes, bytearray, memoryview)) else False):
                out.append(None)
            else:
                out.append(_norm_value(v))
        rows.append(tuple(out))
    return sorted(rows, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))


def spark_rows(df) -> pd.DataFrame:
    rows = df.collect()
    return pd.DataFrame([tuple(r) for r in rows], columns=df.columns, dtype=object)


def compare(spark_df, root: str, sql: str) -> tuple[bool, str]:
    got = spark_rows(spark_df)
    want = duckdb_rows(root, sql)
    if list(got.columns) != list(want.columns):
        return False, f"columns differ: {list(got.columns)} vs {list(want.columns)}"
    g, w = normalized(got), normalized(want)
    if g == w:
        return True, f"{len(g)} rows"
    from collections import Counter

    cg, cw = Counter(g), Counter(w)
    extra = list((cg - cw).elements())[:3]
    missing = list((cw - cg).elements())[:3]
    return False, f"{len(g)} vs {len(w)} rows; extra {extra}; missing {missing}"
