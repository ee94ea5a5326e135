"""Comparison helpers: DataFrames against DuckDB SQL, and small trip fixtures."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
from pyspark.sql import DataFrame, SparkSession

from ridelake.schema import SOURCE_SCHEMA

TABLES = (
    "trips", "trip_feed", "stations", "load_runs", "lake_objects", "trip_audits", "event_trips", "rentals", "dock_reports",
)


def _norm(v):
    if v is None:
        return (0, "")
    if isinstance(v, float):
        return (0, "") if math.isnan(v) else (1, round(v, 9))
    if isinstance(v, bool):
        return (1, int(v))
    if isinstance(v, int):
        return (1, float(v))
    if isinstance(v, (dt.date, dt.datetime)):
        return (1, v.isoformat())
    return (1, str(v))


def canonical(rows) -> list:
    return sorted(tuple(_norm(v) for v in r) for r in rows)


def duck_tables(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def duck_rows(con: duckdb.DuckDBPyConnection, sql: str) -> tuple[list[str], list[tuple]]:
    cur = con.execute(sql)
    return [d[0] for d in cur.description], cur.fetchall()


def assert_same_rows(df: DataFrame, con: duckdb.DuckDBPyConnection, sql: str) -> int:
    """``df`` has the columns and (as a multiset) the rows of ``sql``; returns the row count."""
    cols, expected = duck_rows(con, sql)
    assert df.columns == cols
    got = canonical(tuple(r) for r in df.collect())
    want = canonical(expected)
    assert len(got) == len(want)
    assert got == want
    return len(got)


def trips_frame(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """A source trips DataFrame from dicts naming some of the ten columns (others NULL)."""
    names = [f.name for f in SOURCE_SCHEMA.fields]
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], SOURCE_SCHEMA)


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


# The nine-row fixture: made-up trips exercising boundaries, repeats and NULLs.
NINE_ROWS = [
    dict(trip_id="t1", start_time=ts("2024-01-31 00:00:00"), start_station_id=1, end_station_id="2", duration_minutes=10),
    dict(trip_id="t1", start_time=ts("2024-01-31 00:30:00"), start_station_id=1, end_station_id="2", duration_minutes=20),
    dict(trip_id="t2", start_time=ts("2024-01-31 07:05:00"), start_station_id=1, end_station_id="10", duration_minutes=None),
    dict(trip_id="t3", start_time=ts("2024-01-31 07:59:59.999999"), start_station_id=2, end_station_id="10", duration_minutes=30),
    dict(trip_id="t4", start_time=ts("2024-01-31 23:59:59.999999"), start_station_id=None, end_station_id="Event", duration_minutes=60),
    dict(trip_id="t5", start_time=ts("2024-02-01 00:00:00"), start_station_id=1, end_station_id="10", duration_minutes=90),
    dict(trip_id=None, start_time=ts("2024-02-01 09:00:00"), start_station_id=3, end_station_id=None, duration_minutes=5),
    dict(trip_id="t6", start_time=ts("2024-02-01 09:10:00"), start_station_id=4, end_station_id="2", duration_minutes=0),
    dict(trip_id="t7", start_time=ts("2024-02-29 12:00:00"), start_station_id=5, end_station_id="3", duration_minutes=None),
]


def expect_failure(action) -> str:
    """Run ``action``; return the text of the error it raised, or fail if it succeeded."""
    try:
        action()
    except Exception as error:  # Spark surfaces data errors as several exception types
        return str(error)
    raise AssertionError("the action was expected to fail but succeeded")
