"""Run DuckDB SQL over the input tables and compare with Spark results."""

from __future__ import annotations

import math
from collections import Counter
from datetime import date, datetime

import duckdb

TABLES = ["import_rows", "landed_files", "ncm_codes", "nomenclature_history", "run_requests", "roster_payloads"]


def duckdb_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, digits: int = 9):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        # relative rounding so sums in a different order still compare equal
        return float(f"{v:.{digits}g}")
    if isinstance(v, datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    return v


def as_multiset(cols: list[str], rows, order: list[str]) -> Counter:
    index = [cols.index(c) for c in order]
    return Counter(tuple(_norm(r[i]) for i in index) for r in rows)


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    rows = df.collect()
    return df.columns, [tuple(r) for r in rows]


def diff(spark_df, tables_dir: str, sql: str) -> tuple[Counter, Counter]:
    s_cols, s_rows = spark_rows(spark_df)
    d_cols, d_rows = duckdb_rows(tables_dir, sql)
    assert sorted(s_cols) == sorted(d_cols), (s_cols, d_cols)
    a = as_multiset(s_cols, s_rows, s_cols)
    b = as_multiset(d_cols, d_rows, s_cols)
    return a - b, b - a
