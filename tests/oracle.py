"""Helpers that compare a Spark result with a DuckDB statement of it."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb

from taxomatch.sources.tables import INPUT_TABLES


def duckdb_connection(data_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every input table as a view of its name."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in INPUT_TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def normalize(v, places: int = 6):
    """A hashable, engine-neutral form of one value."""
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (float, decimal.Decimal)):
        f = float(v)
        if math.isnan(f):
            return "nan"
        return round(f, places) + 0.0
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(normalize(x, places) for x in v)
    if hasattr(v, "asDict"):
        return tuple(normalize(x, places) for x in v)
    return v


def rows_of(rows, places: int = 6) -> Counter:
    return Counter(tuple(normalize(x, places) for x in r) for r in rows)


def compare(spark_df, con, sql: str, places: int = 6):
    """Return (missing, extra): rows only in DuckDB's result, only in Spark's."""
    got = rows_of(spark_df.collect(), places)
    want = rows_of(con.execute(sql).fetchall(), places)
    return want - got, got - want
