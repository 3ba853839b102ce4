"""Helpers to compare a Spark result with a DuckDB reference result."""

import math

import duckdb
import numpy as np
import pandas as pd

TABLES = ("repositories", "refs", "commits", "tree_entries", "blobs", "nodes", "snapshot_files")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, pd.Timestamp):
        return v.tz_convert("UTC").tz_localize(None) if v.tzinfo else v
    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, (np.integer,)):
        return int(v)
    return v


def rows(pdf: pd.DataFrame) -> list:
    return sorted((tuple(_norm(x) for x in r) for r in pdf.itertuples(index=False)), key=repr)


def assert_same(spark_df, con, sql: str):
    got = spark_df.toPandas()
    want = con.execute(sql).df()
    assert list(got.columns) == list(want.columns)
    a, b = rows(got), rows(want)
    only_spark = [r for r in a if r not in b][:3]
    only_sql = [r for r in b if r not in a][:3]
    assert a == b, f"{len(a)} vs {len(b)} rows; only spark {only_spark}; only sql {only_sql}"
