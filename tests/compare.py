"""Compare a Spark DataFrame with DuckDB SQL over the same Parquet tables, as multisets."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pandas as pd

TABLES = (
    "result_pages", "listing", "report_catalog", "reports", "company_info", "company_map",
    "company_track", "watchlist", "payloads", "bundles",
)


def duckdb_frame(folder: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetch_df()


def _norm(value):
    if value is None or value is pd.NaT:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return None
        return round(value, 6)
    if isinstance(value, (bytes, bytearray, memoryview)):
        return bytes(value)
    if isinstance(value, pd.Timestamp):
        if value is pd.NaT:
            return None
        if value.tzinfo is not None:
            value = value.tz_convert("UTC").tz_localize(None)
        return value.to_pydatetime()
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, dt.date):
        return dt.datetime(value.year, value.month, value.day)
    if hasattr(value, "item") and not isinstance(value, (str, bytes)):
        try:
            return _norm(value.item())
        except (ValueError, AttributeError):
            return value
    try:
        if pd.isna(value):
            return None
    except (TypeError, ValueError):
        pass
    return value


def rows_of(records, columns) -> list[tuple]:
    return sorted((tuple(_norm(r[c]) for c in columns) for r in records), key=repr)


def compare(spark_df, folder: str, sql: str, limit: int = 5) -> list[str]:
    """Differences between the Spark result and the SQL result (empty when equal)."""
    expected = duckdb_frame(folder, sql)
    columns = list(spark_df.columns)
    problems = []
    if list(expected.columns) != columns:
        problems.append(f"columns differ: spark {columns} sql {list(expected.columns)}")
        return problems
    got = rows_of([r.asDict() for r in spark_df.collect()], columns)
    want = rows_of(expected.to_dict("records"), columns)
    if got != want:
        from collections import Counter

        g, w = Counter(got), Counter(want)
        extra, missing = list((g - w).elements()), list((w - g).elements())
        problems.append(f"rows differ: spark {len(got)} sql {len(want)}; extra {len(extra)} missing {len(missing)}")
        problems += [f"  extra   {x}" for x in extra[:limit]] + [f"  missing {x}" for x in missing[:limit]]
    return problems
