"""Compare a Spark result with a DuckDB result as multisets of rows."""

from __future__ import annotations

import math
import os
from collections.abc import Sequence

import duckdb
import pandas as pd

TABLES = ("train_points", "test_points", "track_files")


def data_dir(sf: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


def duckdb_frame(sql: str, root: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if not isinstance(v, (list, tuple, str, bytes)) and not hasattr(v, "__len__") and pd.isna(v):
        return None
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return v.item()
        except (ValueError, AttributeError):
            return v
    return v


def _close(a, b, rel: float, abs_: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, tuple) or isinstance(b, tuple):
        return (isinstance(a, tuple) and isinstance(b, tuple) and len(a) == len(b)
                and all(_close(x, y, rel, abs_) for x, y in zip(a, b)))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    if hasattr(a, "isoformat") and hasattr(b, "isoformat"):
        return pd.Timestamp(a) == pd.Timestamp(b)
    return a == b


def rows_of(df: pd.DataFrame, columns: Sequence[str]) -> list[tuple]:
    return [tuple(_norm(v) for v in row) for row in df[list(columns)].itertuples(index=False)]


def assert_same_rows(spark_df, sql: str, root: str, key: Sequence[str] | None = None,
                     rel: float = 1e-9, abs_: float = 1e-9) -> None:
    """Spark and DuckDB agree on columns and, row for row, on values."""
    got = spark_df.toPandas()
    want = duckdb_frame(sql, root)
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    assert len(got) == len(want), (len(got), len(want))
    cols = list(got.columns)
    sort_cols = list(key) if key else cols
    g = sorted(rows_of(got, cols), key=lambda r: _sort_key(r, cols, sort_cols))
    w = sorted(rows_of(want, cols), key=lambda r: _sort_key(r, cols, sort_cols))
    bad = []
    for a, b in zip(g, w):
        for c, x, y in zip(cols, a, b):
            if not _close(x, y, rel, abs_):
                bad.append((c, a[:3], x, y))
    assert not bad, f"{len(bad)} mismatches, first: {bad[:5]}"


def _sort_key(row, cols, sort_cols):
    out = []
    for c in sort_cols:
        v = row[cols.index(c)]
        out.append((v is None, str(v) if not isinstance(v, (int, float)) else "", v if isinstance(v, (int, float)) else 0))
    return out
