"""Helpers for comparing Spark results with reference SQL run in DuckDB."""

from __future__ import annotations

import collections
import datetime as dt
import decimal
import math
import os
import re

import duckdb

from paygl.sources.tables import TABLE_NAMES


def data_dir(sf: str = "sf0.01") -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


def duckdb_over(base: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in TABLE_NAMES:
        path = os.path.join(base, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return str(v.quantize(decimal.Decimal("0.01"))) if v == v.quantize(
            decimal.Decimal("0.01")) else str(v.normalize())
    if isinstance(v, (dt.date, dt.datetime)):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def rows_of_spark(df) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def rows_of_duckdb(con, sql: str) -> tuple[list[str], list[tuple]]:
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    return cols, [tuple(_norm(v) for v in r) for r in res.fetchall()]


def assert_same_rows(spark_df, con, sql: str) -> int:
    """Assert the Spark DataFrame and the SQL return the same multiset of rows and columns."""
    cols, expected = rows_of_duckdb(con, sql)
    assert list(spark_df.columns) == cols, (spark_df.columns, cols)
    got = rows_of_spark(spark_df)
    ce, cg = collections.Counter(expected), collections.Counter(got)
    if ce != cg:
        missing = list((ce - cg).elements())[:5]
        extra = list((cg - ce).elements())[:5]
        raise AssertionError(f"{len(got)} rows vs {len(expected)} expected; "
                             f"missing {missing}; extra {extra}")
    return len(got)


def broadcast_tables(df) -> set[str]:
    """Names of the tables that a plan sends whole, though perhaps filtered, through the driver to every task."""
    found = set()

    def visit(node):
        children = [node.children().apply(i) for i in range(node.children().size())]
        if node.nodeName().startswith("Broadcast"):
            side = children[str(node.buildSide()) == "BuildRight"]
            while side.children().size() == 1:
                side = side.children().apply(0)
            found.update(re.findall(r"(\w+)\.parquet", side.relation().location().rootPaths().mkString(" ")) if "Scan" in side.nodeName() else [])
        for child in children:
            visit(child)

    visit(df._jdf.queryExecution().sparkPlan())
    return found


def shuffled_columns(df) -> list[set[str]]:
    """The columns that each exchange of a plan sends between tasks."""
    found = []

    def visit(node):
        if node.nodeName() == "Exchange":
            found.append({node.output().apply(i).name() for i in range(node.output().size())})
        for i in range(node.children().size()):
            visit(node.children().apply(i))

    visit(df._jdf.queryExecution().executedPlan().initialPlan())
    return found
