"""Compare a Spark result with the reference SQL run by DuckDB, as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

INPUT_TABLES = ("plan_records", "known_carriers", "calendar_lines", "plant_lines", "inventory_years", "mart_loads")


def duckdb_rows(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in INPUT_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    cur = con.execute(sql)
    return [d[0] for d in cur.description], cur.fetchall()


def canon(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return str(int(v)) if v.is_integer() else repr(round(v, 6))
    if isinstance(v, dt.datetime):
        return v.strftime("%Y-%m-%d %H:%M:%S.%f")
    if isinstance(v, dt.date):
        return v.strftime("%Y-%m-%d")
    if isinstance(v, (list, tuple)):
        return repr([canon(x) for x in v])
    return str(v)


def as_bag(columns, rows, order) -> list[str]:
    idx = [columns.index(c) for c in order]
    return sorted(repr(tuple(canon(r[i]) for i in idx)) for r in rows)


def same_rows(spark_df, root: str, sql: str) -> tuple[bool, str]:
    cols = spark_df.columns
    got = as_bag(cols, [tuple(r) for r in spark_df.collect()], cols)
    dcols, drows = duckdb_rows(root, sql)
    missing = [c for c in cols if c not in dcols]
    if missing:
        return False, f"the SQL lacks columns {missing}"
    want = as_bag(dcols, drows, cols)
    if got == want:
        return True, f"{len(got)} rows"
    extra, lack = set(got) - set(want), set(want) - set(got)
    return False, f"{len(got)} vs {len(want)} rows; only Spark: {list(extra)[:2]}; only SQL: {list(lack)[:2]}"
