"""Comparing a Spark DataFrame with a DuckDB statement as multisets of rows."""

from __future__ import annotations

import datetime as dt
import decimal
import json
import math
from collections import Counter

import duckdb

TABLES = [
    "hit_log", "collected_events", "enriched_history", "crm_profiles", "contact_details",
    "user_contacts_prior", "datalayer_pushes",
]


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(value, column: str):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, 6)
    if isinstance(value, decimal.Decimal):
        return round(float(value), 6)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None).isoformat()
    if isinstance(value, dt.date):
        return value.isoformat()
    if column == "payload" and isinstance(value, str):
        try:
            return json.dumps(json.loads(value), sort_keys=True)
        except ValueError:
            return value
    return value


def normalise(cols: list[str], rows) -> Counter:
    return Counter(tuple(_norm(v, c) for v, c in zip(r, cols)) for r in rows)


def diff(spark_df, folder: str, sql: str, limit: int = 5) -> str:
    """'' when equal as multisets; otherwise a short description of the difference."""
    cols, expected = duckdb_rows(folder, sql)
    got_rows = [tuple(r) for r in spark_df.collect()]
    if list(spark_df.columns) != cols:
        return f"columns differ: spark {spark_df.columns} vs sql {cols}"
    got, want = normalise(cols, got_rows), normalise(cols, expected)
    if got == want:
        return ""
    extra = list((got - want).elements())[:limit]
    missing = list((want - got).elements())[:limit]
    return f"rows {sum(got.values())} vs {sum(want.values())}; only spark: {extra}; only sql: {missing}"
