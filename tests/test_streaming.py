"""Feed streams: final state against DuckDB, and restarts that neither lose nor repeat messages."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from ridelake.streaming import feed as streams
from tests.helpers import assert_same_rows, canonical, duck_tables

CASES = [
    ("upsert", streams.STREAM_UPSERT_CURRENT_TRIPS_SQL),
    ("daily", streams.STREAM_DAILY_TRIP_COUNT_SQL),
    ("hourly", streams.STREAM_HOURLY_WINDOWS_SQL),
    ("sliding", streams.STREAM_STATION_SLIDING_COUNTS_SQL),
    ("late", streams.STREAM_LATE_ARRIVAL_REPORT_SQL),
    ("sessions", streams.STREAM_BIKE_SESSIONS_SQL),
]


def run_case(spark, case, source, out, cp, max_files=None):
    if case == "upsert":
        streams.run(streams.start_upsert_current_trips(spark, source, out, cp, max_files_per_trigger=max_files))
        return streams.current_trips(spark, out)
    if case == "daily":
        streams.run(streams.start_daily_trip_count(spark, source, out, cp, max_files_per_trigger=max_files))
        return streams.latest_updates(spark, out, ["date"], streams.DAILY_TRIPS_SCHEMA)
    if case == "hourly":
        streams.run(streams.start_hourly_windows(spark, source, out, cp, max_files_per_trigger=max_files))
        return streams.latest_updates(spark, out, ["window_start", "window_end"], streams.HOURLY_WINDOWS_SCHEMA)
    if case == "sliding":
        streams.run(streams.start_station_sliding_counts(spark, source, out, cp, max_files_per_trigger=max_files))
        return streams.latest_updates(
            spark, out, ["start_station_id", "window_start", "window_end"], streams.SLIDING_SCHEMA
        )
    if case == "late":
        streams.run(streams.start_late_arrival_report(spark, source, out, cp, max_files_per_trigger=max_files))
        return streams.latest_updates(spark, out, ["date"], streams.LATE_REPORT_SCHEMA)
    streams.run(streams.start_bike_event_log(spark, source, out, cp, max_files_per_trigger=max_files))
    return streams.bike_sessions(spark, out)


@pytest.fixture(scope="module")
def feed_parts(sf001):
    """The sf0.001 feed cut into four arrival files in an order unrelated to received_at."""
    table = pq.read_table(f"{sf001}/trip_feed.parquet")
    order = sorted(range(table.num_rows), key=lambda i: (i * 7919) % table.num_rows)
    shuffled = table.take(order)
    size = -(-table.num_rows // 4)
    return [shuffled.slice(i * size, size) for i in range(4)]


def arrive_and_run(tmp_path, parts, run_once):
    """Deliver the parts one file at a time, stopping and restarting the job after each."""
    folder = tmp_path / "arrivals"
    folder.mkdir()
    got = None
    for i, part in enumerate(parts):
        pq.write_table(part, folder / f"feed-{i:03d}.parquet")
        got = run_once(str(folder))
    return got


@pytest.mark.parametrize("case,sql", CASES, ids=[c for c, _ in CASES])
def test_stream_final_state_matches_sql(spark, sf001, workdir, case, sql):
    got = run_case(spark, case, streams.feed_source(sf001), f"{workdir}/out", f"{workdir}/cp")
    assert_same_rows(got, duck_tables(sf001), sql)


@pytest.mark.parametrize("case,sql", CASES, ids=[c for c, _ in CASES])
def test_restart_after_each_arrival_gives_same_result(spark, sf001, feed_parts, workdir, tmp_path, case, sql):
    out, cp = f"{workdir}/out", f"{workdir}/cp"
    got = arrive_and_run(tmp_path, feed_parts, lambda src: run_case(spark, case, src, out, cp))
    assert_same_rows(got, duck_tables(sf001), sql)


def test_stream_ingest_survives_restarts(spark, sf001, feed_parts, workdir, tmp_path):
    out, cp = f"{workdir}/lake", f"{workdir}/cp"

    def once(src):
        streams.run(streams.start_ingest_to_lake(spark, src, out, cp))
        return streams.read_ingested_lake(spark, out)

    got = arrive_and_run(tmp_path, feed_parts, once)
    assert_same_rows(got, duck_tables(sf001), streams.STREAM_INGEST_FEED_SQL)


def test_stream_ingest_writes_one_file_per_hour_and_batch(spark, sf001, workdir):
    out = f"{workdir}/lake"
    streams.run(streams.start_ingest_to_lake(spark, streams.feed_source(sf001), out, f"{workdir}/cp"))
    files = streams.read_ingested_lake(spark, out).groupBy("date", "hour").agg(F.count_distinct("_metadata.file_path").alias("files"))
    assert files.agg(F.max("files")).first()[0] == 1


def test_sessions_split_at_exactly_thirty_minutes(spark):
    from ridelake.operators.sessions import sessionize
    import datetime as dt

    t0 = dt.datetime(2024, 1, 1, 9, 50)
    times = [t0, t0 + dt.timedelta(minutes=29), t0 + dt.timedelta(minutes=59), t0 + dt.timedelta(minutes=120)]
    events = spark.createDataFrame([("b", t) for t in times], "bikeid string, start_time timestamp_ntz")
    got = canonical(tuple(r) for r in sessionize(events, "bikeid", "start_time", 30).collect())
    want = canonical([("b", times[0], times[1], 2), ("b", times[2], times[2], 1), ("b", times[3], times[3], 1)])
    assert got == want


def test_snapshot_bounds_reads_and_keeps_results(spark, sf001, feed_parts, workdir, tmp_path):
    out, cp = f"{workdir}/out", f"{workdir}/cp"
    folder = tmp_path / "arrivals"
    folder.mkdir()
    for i, part in enumerate(feed_parts):
        pq.write_table(part, folder / f"feed-{i:03d}.parquet")
        streams.run(streams.start_daily_trip_count(spark, str(folder), out, cp))
        if i == 1:
            assert streams.snapshot_updates(spark, out, ["date"], streams.DAILY_TRIPS_SCHEMA) is not None
    got = streams.latest_updates(spark, out, ["date"], streams.DAILY_TRIPS_SCHEMA)
    assert_same_rows(got, duck_tables(sf001), streams.STREAM_DAILY_TRIP_COUNT_SQL)
    snapshot, upto = streams._newest_snapshot(spark, out)
    assert snapshot is not None and upto >= 1


def test_current_trips_snapshot_keeps_results(spark, sf001, feed_parts, workdir, tmp_path):
    out, cp = f"{workdir}/out", f"{workdir}/cp"
    folder = tmp_path / "arrivals"
    folder.mkdir()
    for i, part in enumerate(feed_parts):
        pq.write_table(part, folder / f"feed-{i:03d}.parquet")
        streams.run(streams.start_upsert_current_trips(spark, str(folder), out, cp))
        if i in (1, 2):
            assert streams.snapshot_current_trips(spark, out) is not None
    assert_same_rows(streams.current_trips(spark, out), duck_tables(sf001), streams.STREAM_UPSERT_CURRENT_TRIPS_SQL)
