"""Compare a Spark result with a DuckDB statement over the same Parquet line tables."""

from __future__ import annotations

import math
from collections import Counter

import duckdb
import pandas as pd

LINE_TABLES = ("box_lines", "play_lines", "score_lines")


def duckdb_rows(tables_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in LINE_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    return con.execute(sql).df()


def _norm(value, places: int):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return None
        return round(value, places)
    if isinstance(value, pd.Timestamp):
        if value.tzinfo is not None:
            value = value.tz_convert("UTC").tz_localize(None)
        return value.to_pydatetime()
    if hasattr(value, "item"):
        return _norm(value.item(), places)
    return value


def as_multiset(df: pd.DataFrame, places: int = 6) -> Counter:
    df = df.astype(object).where(pd.notna(df), None)
    return Counter(tuple(_norm(v, places) for v in row) for row in df.itertuples(index=False, name=None))


def assert_same_rows(spark_df, tables_dir: str, sql: str, places: int = 6) -> None:
    expected = duckdb_rows(tables_dir, sql)
    got = spark_df.toPandas()
    assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))
    g, e = as_multiset(got, places), as_multiset(expected, places)
    missing, extra = e - g, g - e
    assert not missing and not extra, (
        f"{len(got)} vs {len(expected)} rows; missing {list(missing.items())[:3]} extra {list(extra.items())[:3]}")
