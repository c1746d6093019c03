"""Comparison of a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ("bench_runs", "pred_exports", "model_catalog", "experiment_specs")


def data_root(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duckdb_frame(sql: str, root: str) -> pd.DataFrame:
    con = duckdb.connect()
    try:
        con.execute("SET TimeZone = 'UTC'")
        for t in TABLES:
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
        return con.execute(sql).df()
    finally:
        con.close()


def _norm(v, digits: int):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        if v == 0 or math.isinf(v):
            return v
        return float(f"{v:.{digits}g}")
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return _norm(v.item(), digits)
        except (ValueError, AttributeError):
            pass
    if isinstance(v, (list, tuple)) or (hasattr(v, "tolist") and not isinstance(v, str)):
        seq = v.tolist() if hasattr(v, "tolist") else v
        return tuple(_norm(x, digits) for x in seq)
    if isinstance(v, pd.Timestamp):
        return (v.tz_convert("UTC").tz_localize(None) if v.tzinfo else v).isoformat()
    return v


def _key(r: tuple) -> tuple:
    return tuple((x is None, f"{x:.6g}" if isinstance(x, float) else str(x)) for x in r)


def rows(frame: pd.DataFrame, columns, digits: int) -> list[tuple]:
    out = []
    for rec in frame[list(columns)].itertuples(index=False, name=None):
        out.append(tuple(_norm(None if (isinstance(x, float) and math.isnan(x)) else x, digits) for x in rec))
    return sorted(out, key=_key)


def _close(a, b, rel: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=rel, abs_tol=1e-12) or (math.isinf(a) and a == b)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-12)
    return a == b


def assert_same_rows(spark_df, sql: str, root: str, digits: int = 12, rel: float = 1e-9) -> int:
    """Assert the Spark result and the SQL result hold the same multiset of rows.

    Doubles are compared with a relative tolerance ``rel``. Returns the row count.
    """
    got = spark_df.toPandas()
    want = duckdb_frame(sql, root)
    cols = list(spark_df.columns)
    assert list(want.columns) == cols, f"columns differ: {list(want.columns)} != {cols}"
    g, w = rows(got, cols, digits), rows(want, cols, digits)
    assert len(g) == len(w), f"row counts differ: spark {len(g)} vs sql {len(w)}"
    bad = [(x, y) for x, y in zip(g, w) if not all(_close(a, b, rel) for a, b in zip(x, y))]
    if bad:
        raise AssertionError(f"{len(bad)} rows differ; first (spark, sql) pairs: {bad[:3]}")
    return len(g)
