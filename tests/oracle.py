"""Compare a Spark result with the rows of a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ("ledger_txn", "txn_arrivals", "ledgers", "upload_files", "stored_pages", "memo_lines", "category_rules", "budgets")


def duck_rows(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, np.ndarray):
        return tuple(v.tolist())
    if isinstance(v, np.generic):
        return v.item()
    if isinstance(v, (list, tuple)):
        return tuple(v)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if hasattr(v, "isoformat") and not isinstance(v, str):
        return pd.Timestamp(v).to_pydatetime().replace(tzinfo=None)
    try:
        from decimal import Decimal
        if isinstance(v, Decimal):
            return float(v)
    except ImportError:
        pass
    return v


def _rows(df: pd.DataFrame, cols):
    out = []
    for rec in df[cols].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _key(row):
    return tuple((v is None, "" if v is None else (round(v, 4) if isinstance(v, float) else str(v))) for v in row)


def _close(a, b, rel=1e-6, abs_=1e-6):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
        except (TypeError, ValueError):
            return False
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b or str(a) == str(b)


def compare(spark_df, duck_df: pd.DataFrame, max_report: int = 5) -> list[str]:
    """Multiset comparison with a float tolerance; returns a list of problems (empty when equal)."""
    sp = spark_df.toPandas()
    cols = list(sp.columns)
    problems = []
    missing = [c for c in cols if c not in duck_df.columns]
    if missing:
        return [f"oracle lacks columns {missing}"]
    a = sorted(_rows(sp, cols), key=_key)
    b = sorted(_rows(duck_df, cols), key=_key)
    if len(a) != len(b):
        problems.append(f"row counts differ: spark {len(a)} vs oracle {len(b)}")
    for x, y in zip(a, b):
        if not all(_close(u, v) for u, v in zip(x, y)):
            problems.append(f"spark {x} != oracle {y}")
            if len(problems) >= max_report:
                break
    return problems
