"""Comparing query results with reference SQL run by DuckDB."""

from __future__ import annotations

import datetime
import math
from collections import Counter

import duckdb
from pyspark.sql import Row

CORPUS_TABLES = ("catalogue", "papers", "paper_files", "lexicon")


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with the corpus tables registered as views."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in CORPUS_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    return con


def normal(value):
    """A hashable, engine-neutral form of a value."""
    if isinstance(value, Row):
        return tuple(normal(v) for v in value)
    if isinstance(value, dict):
        return tuple(normal(v) for v in value.values())
    if isinstance(value, (list, tuple)):
        return tuple(normal(v) for v in value)
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return float(f"{value:.9g}")
    if isinstance(value, datetime.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    if isinstance(value, datetime.date):
        return value.isoformat()
    if isinstance(value, bool):
        return value
    if hasattr(value, "is_integer") and not isinstance(value, int):
        return float(f"{float(value):.9g}")
    return value


def bag(rows) -> Counter:
    return Counter(tuple(normal(v) for v in r) for r in rows)


def spark_rows(df):
    return [tuple(r) for r in df.collect()]


def sql_rows(con, sql: str):
    return con.execute(sql).fetchall()


def diff(left: Counter, right: Counter, limit: int = 5) -> str:
    only_left = list((left - right).items())[:limit]
    only_right = list((right - left).items())[:limit]
    return f"only in query: {only_left}\nonly in reference: {only_right}"
