"""Helpers shared by the tests: test-data folders and comparison with DuckDB SQL."""

import math
import os

import duckdb
import pandas as pd

TABLES = (
    "contract_records",
    "api_pages",
    "prediction_log",
    "tracking_runs",
    "run_metrics",
    "registered_versions",
    "landing_runs",
)


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck(source_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(source_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return v
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def _rows(records):
    out = [tuple(_norm(v) for v in r) for r in records]
    return sorted(out, key=lambda r: tuple((x is None, f"{x:.5g}" if isinstance(x, float) else str(x)) for x in r))


def spark_rows(df):
    return [tuple(r) for r in df.collect()]


def assert_same_rows(df, source_dir: str, sql: str, rel: float = 1e-6):
    """Compare a Spark result with DuckDB running the reference SQL, as bags of rows."""
    con = duck(source_dir)
    expected = con.execute(sql).fetchall()
    cols = [d[0] for d in con.description]
    assert list(df.columns) == cols, (df.columns, cols)
    got = _rows(spark_rows(df))
    exp = _rows(expected)
    assert len(got) == len(exp), (len(got), len(exp))
    for g, e in zip(got, exp):
        for a, b in zip(g, e):
            if isinstance(a, float) and isinstance(b, float):
                assert math.isclose(a, b, rel_tol=rel, abs_tol=1e-9), (g, e)
            else:
                assert a == b, (g, e)
