"""Compare a Spark result with reference SQL run on DuckDB over the same tables."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = [
    "raw_users",
    "raw_books",
    "raw_ratings",
    "raw_context",
    "raw_tagged_items",
]


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck(data_path: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_path}/{t}.parquet')")
    return con


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if v == 0:
            return 0.0
        return float(f"{v:.{digits}g}")
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "toArray"):
        return tuple(_norm(float(x), digits) for x in v.toArray())
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, digits)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return _norm(tuple(v), digits)
    return v


def normalized_rows(rows, digits: int = 9):
    return sorted((tuple(_norm(v, digits) for v in r) for r in rows), key=repr)


def sql_rows(data_path: str, sql: str):
    con = duck(data_path)
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def assert_matches_sql(df, data_path: str, sql: str, digits: int = 9):
    cols, expected = sql_rows(data_path, sql)
    assert df.columns == cols, (df.columns, cols)
    got = normalized_rows(df.collect(), digits)
    want = normalized_rows(expected, digits)
    assert len(got) == len(want), (len(got), len(want))
    if got != want:
        missing = [r for r in want if r not in set(got)][:5]
        extra = [r for r in got if r not in set(want)][:5]
        raise AssertionError(f"rows differ; missing {missing}; extra {extra}")
