"""Compare a Spark job's rows with the DuckDB reference SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb

RAW_TABLES = ("yellow_tripdata", "green_tripdata", "taxi_zones")


def duck_rows(table_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{table_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    rows = cur.fetchall()
    con.close()
    return cols, rows


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return repr(v + 0.0)
    if isinstance(v, decimal.Decimal):
        return format(v.normalize(), "f") if v == v.to_integral() else str(v.normalize())
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, int) and not isinstance(v, bool):
        return str(v)
    return v


def normalized(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def compare(spark_df, table_dir: str, sql: str) -> list[str]:
    """Differences between the job and the SQL (empty when they agree as multisets, columns in order)."""
    problems = []
    cols, drows = duck_rows(table_dir, sql)
    if [c.lower() for c in cols] != [c.lower() for c in spark_df.columns]:
        problems.append(f"columns differ: spark={spark_df.columns} sql={cols}")
        return problems
    srows = [tuple(r) for r in spark_df.collect()]
    a, b = normalized(srows), normalized(drows)
    if a != b:
        only_s = list((a - b).elements())[:5]
        only_d = list((b - a).elements())[:5]
        problems.append(f"rows differ: spark={len(srows)} sql={len(drows)}; only spark {only_s}; only sql {only_d}")
    return problems
