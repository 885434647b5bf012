"""Row comparison of a Spark result with DuckDB reference SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb
import numpy as np
import pandas as pd

SOURCES = ("posts", "postmeta", "usermeta", "manufacturer_profiles", "project_sheets", "part_specs",
           "quote_sheets", "purchase_lines", "drawing_files")


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in SOURCES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, (bool, np.bool_)):
        return bool(v)
    if isinstance(v, (int, np.integer)):
        return int(v)
    if isinstance(v, (float, np.floating)):
        if math.isnan(v):
            return None
        return float(f"{float(v):.9g}")
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None).isoformat()
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def spark_rows(df) -> tuple[list[str], Counter]:
    return df.columns, Counter(tuple(_norm(x) for x in r) for r in df.collect())


def duck_rows(con, sql: str) -> tuple[list[str], Counter]:
    rel = con.sql(sql)
    cols = rel.columns
    return cols, Counter(tuple(_norm(x) for x in r) for r in rel.fetchall())


def diff(df, con, sql: str, show: int = 5) -> str | None:
    """None when equal as multisets (with the same column names), else a short report."""
    sc, sr = spark_rows(df)
    dc, dr = duck_rows(con, sql)
    if sc != dc:
        return f"columns differ: spark {sc} reference {dc}"
    if sr == dr:
        return None
    only_s, only_d = sr - dr, dr - sr
    lines = [f"rows: spark {sum(sr.values())} reference {sum(dr.values())}; "
             f"only spark {sum(only_s.values())}, only reference {sum(only_d.values())}"]
    lines += ["  spark     " + repr(r) for r in sorted(only_s, key=repr)[:show]]
    lines += ["  reference " + repr(r) for r in sorted(only_d, key=repr)[:show]]
    return "\n".join(lines)
