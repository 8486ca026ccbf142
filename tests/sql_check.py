"""Compare a Spark result with reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import json
import math
import os

import duckdb

TABLES = [
    "raw_customers", "api_responses", "weather_hourly", "weather_daily", "app_snapshots", "player_counts",
    "creatures", "creature_types", "creature_stats", "creature_abilities", "manifest_nodes", "node_columns",
    "target_lists", "fetch_attempts", "catalog_columns",
]


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    columns = [d[0] for d in cur.description]
    return columns, cur.fetchall()


def norm(v, json_columns: bool = False):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    if json_columns and isinstance(v, str):
        try:
            return json.dumps(json.loads(v), sort_keys=True)
        except ValueError:
            return v
    return v


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def assert_same_rows(spark_df, folder: str, sql: str, json_columns: tuple[str, ...] = ()) -> int:
    """Assert the Spark frame and the SQL give the same multiset of rows.

    Columns named in ``json_columns`` compare as JSON values."""
    columns = spark_df.columns
    want_cols, want_rows = duckdb_rows(folder, sql)
    assert want_cols == columns, (want_cols, columns)
    flags = [c in json_columns for c in columns]
    got = sorted((tuple(norm(x, f) for x, f in zip(r, flags)) for r in spark_df.collect()), key=_key)
    want = sorted((tuple(norm(x, f) for x, f in zip(r, flags)) for r in want_rows), key=_key)
    if got != want:
        extra = [r for r in got if r not in want][:3]
        missing = [r for r in want if r not in got][:3]
        raise AssertionError(f"{len(got)} rows vs {len(want)} expected; extra {extra}; missing {missing}")
    return len(got)
