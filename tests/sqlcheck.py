"""Compare a Spark DataFrame with the rows DuckDB gives for answer SQL over the same tables."""

import math
from datetime import datetime, timezone
from decimal import Decimal

import duckdb

TABLES = ["shop_events", "rating_history", "month_manifest", "stored_files", "events"]


def _norm(v):
    if v is None:
        return (0, "")
    if isinstance(v, bool):
        return (4, int(v))
    if isinstance(v, float):
        return (1, "nan") if math.isnan(v) else (2, round(v, 6))
    if isinstance(v, (int, Decimal)):
        return (2, round(float(v), 6))
    if isinstance(v, datetime):
        if v.tzinfo is not None:
            v = v.astimezone(timezone.utc).replace(tzinfo=None)
        return (3, v.isoformat())
    return (6, str(v))


def duckdb_for(data_dir):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{data_dir}/{t}.parquet'")
    return con


def rows_of(df):
    return sorted(tuple(_norm(x) for x in r) for r in df.collect())


def sql_rows(con, sql):
    return sorted(tuple(_norm(x) for x in r) for r in con.execute(sql).fetchall())


def assert_same(df, con, sql):
    got, want = rows_of(df), sql_rows(con, sql)
    assert len(got) == len(want), (len(got), len(want))
    assert got == want, (sorted(set(got) - set(want))[:3], sorted(set(want) - set(got))[:3])
