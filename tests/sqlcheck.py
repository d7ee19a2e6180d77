"""Compare a Spark result with DuckDB SQL over the same Parquet tables, as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter
from decimal import Decimal

import duckdb

from centwise.plans.result_sql import result_sql
from centwise.sources.tables import SCHEMAS


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in SCHEMAS:
        path = os.path.join(tables_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def canon(v):
    """A hashable, exact form of a value: decimals and ints as ratios, times as UTC text."""
    if v is None or isinstance(v, (bool, str)):
        return v
    if isinstance(v, Decimal):
        return ("num",) + v.as_integer_ratio()
    if isinstance(v, int):
        return ("num", v, 1)
    if isinstance(v, float):
        return ("nan",) if math.isnan(v) else ("float", float(f"{v:.12g}"))
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, dt.date):
        return ("date", v.isoformat())
    if isinstance(v, (list, tuple)):
        return tuple(canon(x) for x in v)
    if isinstance(v, dict):
        return tuple((k, canon(x)) for k, x in v.items())
    return v


def spark_rows(df) -> Counter:
    return Counter(tuple(canon(x) for x in r) for r in df.collect())


def sql_rows(con, sql: str) -> Counter:
    return Counter(tuple(canon(x) for x in r) for r in con.execute(sql).fetchall())


def assert_matches_sql(df, tables_dir: str, query: str) -> None:
    """The DataFrame holds exactly the rows of the SQL stating the query's result."""
    got = spark_rows(df)
    want = sql_rows(duck(tables_dir), result_sql(query))
    if got != want:
        only_got = list((got - want).elements())[:5]
        only_want = list((want - got).elements())[:5]
        raise AssertionError(
            f"{query}: {sum(got.values())} rows vs {sum(want.values())}; "
            f"only in result: {only_got}; only in SQL: {only_want}"
        )


def plan_text(df, mode: str = "formatted") -> str:
    """The physical plan as ``explain()`` prints it."""
    import contextlib
    import io

    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        df.explain(mode=mode)
    return buffer.getvalue()
