"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb
import numpy as np
import pandas as pd

RAW_TABLES = ("shop_events", "intent_scores", "upload_rows", "prediction_ledger", "delayed_labels",
              "prediction_log", "metric_samples", "tracking_runs", "run_metrics", "run_params", "score_exports",
              "score_manifests")


def data_dir(sf: str = "sf0.01") -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in RAW_TABLES:
        path = os.path.join(base_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm_frame(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        s = out[c]
        if isinstance(s.dtype, pd.DatetimeTZDtype):
            out[c] = s.dt.tz_convert("UTC").dt.tz_localize(None)
    return out


def _norm_value(v):
    if v is None or v is pd.NA:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if v is pd.NaT:
        return None
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None) if v.tzinfo is None else \
            v.tz_convert("UTC").tz_localize(None).to_pydatetime()
    if isinstance(v, np.generic):
        v = v.item()
        return None if isinstance(v, float) and math.isnan(v) else v
    if isinstance(v, (list, tuple, np.ndarray)):
        return [_norm_value(x) for x in v]
    if isinstance(v, dict):
        return {k: _norm_value(x) for k, x in sorted(v.items())}
    if hasattr(v, "date") and hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.astimezone(__import__("datetime").timezone.utc).replace(tzinfo=None)
    return v


def _same(a, b, tol):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=tol, abs_tol=tol)
    if isinstance(a, list) and isinstance(b, list):
        return len(a) == len(b) and all(_same(x, y, tol) for x, y in zip(a, b))
    if hasattr(a, "isoformat") and hasattr(b, "isoformat"):
        return pd.Timestamp(a) == pd.Timestamp(b)
    return a == b


def rows_of(pdf: pd.DataFrame, columns) -> list[tuple]:
    pdf = _norm_frame(pdf)
    return [tuple(_norm_value(v) for v in row) for row in pdf[list(columns)].itertuples(index=False)]


def _sort_key(row):
    return tuple((0, "") if v is None else (1, repr(v) if not isinstance(v, (int, float)) else f"{float(v):+.6e}")
                 for v in row)


def assert_matches(spark_df, sql: str, base_dir: str, key=None, tol: float = 1e-9, columns=None):
    """Assert that the Spark frame has the same rows as the SQL result."""
    got = spark_df.toPandas()
    want = duck(base_dir).sql(sql).df()
    cols = list(columns or want.columns)
    missing = [c for c in cols if c not in got.columns]
    assert not missing, f"missing columns {missing}; got {list(got.columns)}"
    g = rows_of(got, cols)
    w = rows_of(want, cols)
    assert len(g) == len(w), f"row count {len(g)} != oracle {len(w)}"
    if key:
        idx = [cols.index(k) for k in key]
        def keyf(r):
            return _sort_key([r[i] for i in idx])
    else:
        keyf = _sort_key
    g.sort(key=keyf)
    w.sort(key=keyf)
    bad = [(x, y) for x, y in zip(g, w) if not all(_same(a, b, tol) for a, b in zip(x, y))]
    assert not bad, f"{len(bad)} rows differ; first: spark={bad[0][0]} oracle={bad[0][1]} cols={cols}"
    return len(g)
