"""Ready-to-run reports over a folder of source tables.

Each function takes a session and the folder holding ``trips.parquet`` and the
other tables, reads what it needs and returns the report ``DataFrame`` without
collecting it.  They are the entry points for scheduled runs and for the
command line; the computations themselves live in ``analyses``, ``quality``,
``runlog`` and ``objects`` and take DataFrames.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession

from ridelake.operators import slicing
from ridelake.plans import analyses, approx, feed, graphs, lakeops, loads, models, objects, quality, runlog
from ridelake.schema import conform_to_source
from ridelake.sources.tables import read_table, read_trips
from ridelake.sources.workspace import new_folder

# The inclusive day range the range report reads by default: the first quarter of 2024.
DEFAULT_RANGE = ("2024-01-01", "2024-03-31")


def daily_trip_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analyses.daily_trip_count(read_trips(spark, tables_dir))


def daily_avg_duration(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analyses.daily_avg_duration(read_trips(spark, tables_dir))


def top_start_stations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analyses.top_start_stations(read_trips(spark, tables_dir))


def daily_avg_trips_per_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analyses.daily_avg_trips_per_hour(read_trips(spark, tables_dir))


def avg_trips_by_hour_of_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analyses.avg_trips_by_hour_of_day(read_trips(spark, tables_dir))


def most_common_route(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analyses.most_common_route(read_trips(spark, tables_dir))


def monthly_trip_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analyses.monthly_trip_count(read_trips(spark, tables_dir))


def longest_avg_duration_station(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analyses.longest_avg_duration_station(read_trips(spark, tables_dir))


def busiest_hour_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analyses.busiest_hour_per_day(read_trips(spark, tables_dir))


def busiest_hour_of_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analyses.busiest_hour_of_day(read_trips(spark, tables_dir))


def quietest_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analyses.quietest_day(read_trips(spark, tables_dir))


def busiest_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analyses.busiest_day(read_trips(spark, tables_dir))


def hourly_trip_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analyses.hourly_trip_series(read_trips(spark, tables_dir))


def daily_ridership_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analyses.daily_ridership_summary(read_trips(spark, tables_dir))


def route_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analyses.route_counts(read_trips(spark, tables_dir))


def top_routes_per_start_station(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analyses.top_routes_per_start_station(read_trips(spark, tables_dir))


def monthly_top_start_stations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analyses.monthly_top_start_stations(read_trips(spark, tables_dir))


def station_daily_departures(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analyses.station_daily_departures(read_trips(spark, tables_dir))


def station_net_flow_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analyses.station_net_flow_daily(read_trips(spark, tables_dir))


def day_of_week_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analyses.day_of_week_profile(read_trips(spark, tables_dir))


def subscriber_type_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analyses.subscriber_type_daily(read_trips(spark, tables_dir))


def bike_daily_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analyses.bike_daily_usage(read_trips(spark, tables_dir))


def round_trip_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analyses.round_trip_share(read_trips(spark, tables_dir))


def station_name_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analyses.station_name_variants(read_trips(spark, tables_dir))


def daily_trip_count_in_range(
    spark: SparkSession, tables_dir: str, first: str = DEFAULT_RANGE[0], last: str = DEFAULT_RANGE[1]
) -> DataFrame:
    return analyses.daily_trip_count_in_range(read_trips(spark, tables_dir), first, last)


# DuckDB reference for the default range of the range report.
DAILY_TRIP_COUNT_IN_RANGE_SQL = analyses.daily_trip_count_in_range_sql(*DEFAULT_RANGE)


def partition_null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.partition_null_profile(read_trips(spark, tables_dir))


def duplicate_trip_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.duplicate_trip_ids(read_trips(spark, tables_dir))


def drop_exact_duplicate_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.drop_exact_duplicate_trips(read_trips(spark, tables_dir))


def end_station_id_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.end_station_id_quarantine(read_trips(spark, tables_dir))


def unknown_station_references(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.unknown_station_references(
        read_trips(spark, tables_dir), read_table(spark, tables_dir, "stations")
    )


def trips_by_council_district(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.trips_by_council_district(
        read_trips(spark, tables_dir), read_table(spark, tables_dir, "stations")
    )


def capped_day_slices(spark: SparkSession, tables_dir: str, n: int = 1000) -> DataFrame:
    return slicing.capped_day_slices(read_trips(spark, tables_dir), n)


def resolve_load_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return runlog.resolve_load_runs(read_table(spark, tables_dir, "load_runs"))


def load_plan_latest_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    return runlog.load_plan_latest_run(read_table(spark, tables_dir, "load_runs"))


def pending_load_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    return runlog.pending_load_days(read_table(spark, tables_dir, "load_runs"))


def lake_object_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return objects.lake_object_audit(read_table(spark, tables_dir, "lake_objects"))


def rerun_duplicate_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return objects.rerun_duplicate_files(read_table(spark, tables_dir, "lake_objects"))


def lake_bytes_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return objects.lake_bytes_by_day(read_table(spark, tables_dir, "lake_objects"))


def small_file_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return objects.small_file_report(read_table(spark, tables_dir, "lake_objects"))


def days_touched_by_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed.days_touched(read_trips(spark, tables_dir), read_table(spark, tables_dir, "trip_feed"))


def feed_redelivery_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed.dedup_redeliveries(read_table(spark, tables_dir, "trip_feed"))


def ingest_register_analyze(spark: SparkSession, tables_dir: str, lag_days: int = 200) -> DataFrame:
    """Load every source day through the lagged schedule into a new lake, register it, count from the table."""
    trips = read_trips(spark, tables_dir)
    lo, hi = loads.source_day_span(trips)
    lag = dt.timedelta(days=lag_days)
    name = f"default.trip_lake_{uuid.uuid4().hex[:10]}"
    return lakeops.ingest_register_analyze(
        spark, trips, lo + lag, hi + lag, new_folder(spark, "lake"), name, lag_days
    )


DAILY_TRIP_COUNT_OF_LOADED_DAYS_SQL = """
SELECT CAST(start_time AS DATE) AS date, count(DISTINCT trip_id) AS daily_total_count_trip
FROM trips WHERE start_time IS NOT NULL GROUP BY 1
"""


def approx_daily_distinct_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_daily_distinct_trips(read_trips(spark, tables_dir))


def approx_duration_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_duration_quantiles(read_trips(spark, tables_dir))


def approx_top_routes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_top_routes(read_trips(spark, tables_dir))


def approx_monthly_distinct_bikes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_monthly_distinct_bikes(read_trips(spark, tables_dir))


def trip_sample_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.trip_sample_per_day(read_trips(spark, tables_dir))


def station_pagerank(spark: SparkSession, tables_dir: str) -> DataFrame:
    return graphs.station_pagerank(read_trips(spark, tables_dir))


def route_graph_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    return graphs.route_graph_components(read_trips(spark, tables_dir))


def trip_duration_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models.trip_duration_model(read_trips(spark, tables_dir))


def end_station_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models.end_station_model(read_trips(spark, tables_dir))


def station_demand_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models.station_demand_forecast(read_trips(spark, tables_dir))


def duration_anomaly_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models.duration_anomaly_flags(read_trips(spark, tables_dir))


def station_hourly_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models.station_hourly_clusters(read_trips(spark, tables_dir))


def station_flow_imbalance_weekly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analyses.station_flow_imbalance_weekly(read_trips(spark, tables_dir))


def pass_type_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analyses.pass_type_daily(read_trips(spark, tables_dir))


def source_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The source trips conformed to the ten declared columns."""
    return conform_to_source(read_trips(spark, tables_dir))


SOURCE_SCAN_SQL = """
SELECT trip_id, subscriber_type, bikeid, start_time, start_station_id, start_station_name, end_time,
       end_station_id, end_station_name, duration_minutes FROM trips
"""


def derive_partition_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return slicing.derive_partition_columns(read_trips(spark, tables_dir))


DERIVE_PARTITION_COLUMNS_SQL = """
SELECT trip_id, subscriber_type, bikeid, start_time, start_station_id, start_station_name, end_time,
       end_station_id, end_station_name, duration_minutes, CAST(start_time AS DATE) AS date,
       lpad(CAST(hour(start_time) AS VARCHAR), 2, '0') AS hour
FROM trips
"""


def day_filter(spark: SparkSession, tables_dir: str, day: str | None = None) -> DataFrame:
    """Source rows starting on ``day`` (by default the latest source day); the filter reaches the scan."""
    trips = read_trips(spark, tables_dir)
    if day is None:
        day = str(loads.source_day_span(trips)[1])
    return conform_to_source(trips.where(slicing.days_filter([day])))


LATEST_DAY_ROWS_SQL = """
SELECT trip_id, subscriber_type, bikeid, start_time, start_station_id, start_station_name, end_time,
       end_station_id, end_station_name, duration_minutes
FROM trips WHERE CAST(start_time AS DATE) = (SELECT max(CAST(start_time AS DATE)) FROM trips)
"""
