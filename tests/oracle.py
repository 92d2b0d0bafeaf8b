"""Run a DuckDB statement over a folder of Parquet tables and compare frames."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb
import pandas as pd

TABLES = ("billing_accounts", "product_instances", "deactivations", "bill_documents",
          "bill_charges", "call_sessions", "web_hits", "campaign_contacts",
          "propensity_scores", "offer_rules", "price_grid", "order_items", "payments",
          "sim_records", "security_records", "code_lists")


def duck(folder: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        p = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con.sql(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, (pd.Timestamp, dt.datetime)):
        ts = pd.Timestamp(v)
        if ts.hour == ts.minute == ts.second == ts.microsecond == 0:
            return ts.date().isoformat()
        return ts.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "item"):
        return v.item()
    return v


def rows(df: pd.DataFrame, columns) -> list[tuple]:
    out = []
    for rec in df[list(columns)].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _key(t):
    return tuple((0, "") if v is None else (1, round(v, 6) if isinstance(v, float) else v)
                 if not isinstance(v, (str, bool)) else (1, str(v)) for v in t)


def _same(a, b, tol=1e-6):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=tol, abs_tol=tol)
    return str(a) == str(b)


def compare(spark_df: pd.DataFrame, duck_df: pd.DataFrame, columns=None, tol=1e-6, show=10):
    columns = list(columns or spark_df.columns)
    assert list(spark_df.columns) == columns, f"columns {list(spark_df.columns)} != {columns}"
    missing = [c for c in columns if c not in duck_df.columns]
    assert not missing, f"oracle lacks {missing}"
    a = sorted(rows(spark_df, columns), key=_key)
    b = sorted(rows(duck_df, columns), key=_key)
    assert len(a) == len(b), f"row counts differ: spark {len(a)} oracle {len(b)}"
    bad = [(x, y) for x, y in zip(a, b) if not all(_same(p, q, tol) for p, q in zip(x, y))]
    assert not bad, f"{len(bad)} rows differ, e.g. " + "\n".join(f"S {x}\nD {y}" for x, y in bad[:show])
