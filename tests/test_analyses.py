"""The ridership analyses against DuckDB statements of the same questions, and a golden fixture."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict

import pytest

from ridelake.plans import analyses, quality
from ridelake.sources.tables import read_table, read_trips
from tests.helpers import NINE_ROWS, assert_same_rows, duck_tables, trips_frame

SINGLE_TABLE = [
    (analyses.daily_trip_count, analyses.DAILY_TRIP_COUNT_SQL),
    (analyses.daily_avg_duration, analyses.DAILY_AVG_DURATION_SQL),
    (analyses.top_start_stations, analyses.TOP_START_STATIONS_SQL),
    (analyses.avg_trips_by_hour_of_day, analyses.AVG_TRIPS_BY_HOUR_OF_DAY_SQL),
    (analyses.most_common_route, analyses.MOST_COMMON_ROUTE_SQL),
    (analyses.monthly_trip_count, analyses.MONTHLY_TRIP_COUNT_SQL),
    (analyses.longest_avg_duration_station, analyses.LONGEST_AVG_DURATION_STATION_SQL),
    (analyses.busiest_hour_of_day, analyses.BUSIEST_HOUR_OF_DAY_SQL),
    (analyses.quietest_day, analyses.QUIETEST_DAY_SQL),
    (analyses.busiest_day, analyses.BUSIEST_DAY_SQL),
    (analyses.hourly_trip_series, analyses.HOURLY_TRIP_SERIES_SQL),
    (analyses.daily_ridership_summary, analyses.DAILY_RIDERSHIP_SUMMARY_SQL),
    (analyses.route_counts, analyses.ROUTE_COUNTS_SQL),
    (analyses.top_routes_per_start_station, analyses.TOP_ROUTES_PER_START_STATION_SQL),
    (analyses.monthly_top_start_stations, analyses.MONTHLY_TOP_START_STATIONS_SQL),
    (analyses.station_daily_departures, analyses.STATION_DAILY_DEPARTURES_SQL),
    (analyses.station_net_flow_daily, analyses.STATION_NET_FLOW_DAILY_SQL),
    (analyses.day_of_week_profile, analyses.DAY_OF_WEEK_PROFILE_SQL),
    (analyses.subscriber_type_daily, analyses.SUBSCRIBER_TYPE_DAILY_SQL),
    (analyses.bike_daily_usage, analyses.BIKE_DAILY_USAGE_SQL),
    (analyses.round_trip_share, analyses.ROUND_TRIP_SHARE_SQL),
    (analyses.station_name_variants, analyses.STATION_NAME_VARIANTS_SQL),
    (analyses.station_flow_imbalance_weekly, analyses.STATION_FLOW_IMBALANCE_WEEKLY_SQL),
    (analyses.pass_type_daily, analyses.PASS_TYPE_DAILY_SQL),
    (quality.partition_null_profile, quality.PARTITION_NULL_PROFILE_SQL),
    (quality.duplicate_trip_ids, quality.DUPLICATE_TRIP_IDS_SQL),
    (quality.drop_exact_duplicate_trips, quality.DROP_EXACT_DUPLICATE_TRIPS_SQL),
    (quality.end_station_id_quarantine, quality.END_STATION_ID_QUARANTINE_SQL),
]


@pytest.mark.parametrize("fn,sql", SINGLE_TABLE, ids=[f.__name__ for f, _ in SINGLE_TABLE])
def test_matches_sql_on_odd_tables(spark, odd_dir, fn, sql):
    assert_same_rows(fn(read_trips(spark, odd_dir)), duck_tables(odd_dir), sql)


@pytest.mark.parametrize("fn,sql", SINGLE_TABLE[:10], ids=[f.__name__ for f, _ in SINGLE_TABLE[:10]])
def test_matches_sql_at_sf001(spark, sf001, fn, sql):
    assert_same_rows(fn(read_trips(spark, sf001)), duck_tables(sf001), sql)


def test_station_table_joins(spark, odd_dir):
    trips, stations = read_trips(spark, odd_dir), read_table(spark, odd_dir, "stations")
    con = duck_tables(odd_dir)
    assert_same_rows(
        quality.unknown_station_references(trips, stations), con, quality.UNKNOWN_STATION_REFERENCES_SQL
    )
    assert_same_rows(quality.trips_by_council_district(trips, stations), con, quality.TRIPS_BY_COUNCIL_DISTRICT_SQL)


def test_range_report_equals_full_report_restricted(spark, sf001):
    trips = read_trips(spark, sf001)
    ranged = {r["date"]: r[1] for r in analyses.daily_trip_count_in_range(trips, "2024-01-01", "2024-01-31").collect()}
    full = {
        r["date"]: r[1]
        for r in analyses.daily_trip_count(trips).collect()
        if r["date"] is not None and dt.date(2024, 1, 1) <= r["date"] <= dt.date(2024, 1, 31)
    }
    assert ranged == full and ranged


D = dt.date
T = dt.datetime


@pytest.fixture(scope="module")
def nine(spark):
    return trips_frame(spark, NINE_ROWS)


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_golden_daily_counts(nine):
    assert sorted(rows(analyses.daily_trip_count(nine))) == [(D(2024, 1, 31), 4), (D(2024, 2, 1), 2), (D(2024, 2, 29), 1)]
    got = dict(rows(analyses.daily_avg_duration(nine)))
    assert got[D(2024, 1, 31)] == 30.0 and got[D(2024, 2, 29)] is None
    assert got[D(2024, 2, 1)] == pytest.approx(31.666666666666668)


def test_golden_top_stations_null_wins_tie(nine):
    assert rows(analyses.top_start_stations(nine)) == [(1, 4), (None, 1), (2, 1), (3, 1), (4, 1)]


def test_golden_hourly_averages(nine):
    got = dict(rows(analyses.daily_avg_trips_per_hour(nine)))
    assert got[D(2024, 1, 31)] == pytest.approx(5 / 3) and got[D(2024, 2, 1)] == 1.5 and got[D(2024, 2, 29)] == 1.0
    assert sorted(rows(analyses.avg_trips_by_hour_of_day(nine))) == [(0, 1.5), (7, 2.0), (9, 2.0), (12, 1.0), (23, 1.0)]


def test_golden_route_month_station(nine):
    assert rows(analyses.most_common_route(nine)) == [(1, "10", 2)]
    assert sorted(rows(analyses.monthly_trip_count(nine))) == [(D(2024, 1, 1), 4), (D(2024, 2, 1), 3)]
    assert rows(analyses.longest_avg_duration_station(nine)) == [("10", 60.0)]


def test_golden_busiest_hours_and_days(nine):
    assert sorted(rows(analyses.busiest_hour_per_day(nine))) == [
        (D(2024, 1, 31), T(2024, 1, 31, 7), 2),
        (D(2024, 2, 1), T(2024, 2, 1, 0), 1),
        (D(2024, 2, 29), T(2024, 2, 29, 12), 1),
    ]
    assert rows(analyses.busiest_hour_of_day(nine)) == [(0, 2)]
    assert rows(analyses.quietest_day(nine)) == [(D(2024, 2, 29), 1)]
    assert rows(analyses.busiest_day(nine)) == [(D(2024, 1, 31), 4)]


def test_results_do_not_depend_on_partitioning(nine):
    a = sorted(rows(analyses.daily_ridership_summary(nine)))
    b = sorted(rows(analyses.daily_ridership_summary(nine.repartition(5))))
    assert a == b


def test_components_match_recursive_sql(spark, odd_dir):
    from ridelake.plans import graphs

    assert_same_rows(
        graphs.route_graph_components(read_trips(spark, odd_dir)), duck_tables(odd_dir), graphs.ROUTE_GRAPH_COMPONENTS_SQL
    )


def test_quarantine_and_comparable_rows_split_the_table(spark, odd_dir):
    trips = read_trips(spark, odd_dir)
    bad = quality.end_station_id_quarantine(trips).drop("reason")
    good = quality.station_comparable(trips)
    assert bad.count() + good.count() == trips.count()
    assert good.unionByName(bad).exceptAll(trips).count() == 0
    reasons = {r["reason"] for r in quality.end_station_id_quarantine(trips).select("reason").distinct().collect()}
    assert reasons <= {"non_numeric", "non_canonical"}


def test_hourly_averages_and_busiest_hours_match_plain_counts(spark, odd_dir):
    trips = read_trips(spark, odd_dir)
    rows, ids = Counter(), defaultdict(set)
    for row in trips.select("start_time", "trip_id").collect():
        hour = row["start_time"] and row["start_time"].replace(minute=0, second=0, microsecond=0)
        rows[hour] += 1
        ids[hour] |= {row["trip_id"]} - {None}
    hours = defaultdict(list)
    for hour in rows:
        hours[hour and hour.date()].append(hour)
    average = {r["date"]: r["daily_hourly_average_trip"] for r in analyses.daily_avg_trips_per_hour(trips).collect()}
    assert average == pytest.approx({day: sum(rows[h] for h in found) / len(found) for day, found in hours.items()})
    busiest = {r["date"]: (r["hour_start"], r["hourly_total_trip"]) for r in analyses.busiest_hour_per_day(trips).collect()}
    best = {day: max(found, key=lambda h: (len(ids[h]), h and -h.hour)) for day, found in hours.items()}
    assert busiest == {day: (hour, len(ids[hour])) for day, hour in best.items()}
