"""Compare a Spark result with a DuckDB reference result as multisets of normalized rows."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

from pubtrace.sources.tables import SCHEMAS

PLACES = 6


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, PLACES) + 0.0
    if isinstance(v, int):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "as_py"):
        return _norm(v.as_py())
    return v


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run ``sql`` in DuckDB over the Parquet tables of ``data_dir``; return column names and rows."""
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in SCHEMAS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def multiset(cols: list[str], rows, order: list[str]) -> Counter:
    """Normalized rows, columns taken in ``order``, counted as a multiset."""
    idx = [cols.index(c) for c in order]
    return Counter(tuple(_norm(r[i]) for i in idx) for r in rows)


def diff(spark_df, data_dir: str, sql: str, limit: int = 5) -> str | None:
    """``None`` when the Spark DataFrame and the SQL give the same rows, else a short report."""
    s_rows = [tuple(r) for r in spark_df.collect()]
    s_cols = spark_df.columns
    d_cols, d_rows = duckdb_rows(data_dir, sql)
    if set(d_cols) != set(s_cols):
        return f"columns differ: spark {s_cols} vs sql {d_cols}"
    a = multiset(s_cols, s_rows, s_cols)
    b = multiset(d_cols, d_rows, s_cols)
    if a == b:
        return None
    only_s = list((a - b).elements())[:limit]
    only_d = list((b - a).elements())[:limit]
    return (f"{sum(a.values())} spark rows vs {sum(b.values())} sql rows\n"
            f"  only in spark: {only_s}\n  only in sql:   {only_d}")
