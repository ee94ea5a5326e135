"""Physical plans: filters reach the scan, only needed columns are read, rankings avoid full sorts."""

from __future__ import annotations

import pytest

from ridelake.operators.slicing import days_filter
from ridelake.plans import analyses
from ridelake.sources.tables import read_trips


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def trips(spark, sf001):
    return read_trips(spark, sf001)


def test_day_range_filter_is_pushed_to_parquet(trips):
    p = plan(analyses.daily_trip_count_in_range(trips, "2024-01-01", "2024-01-31"))
    assert "PushedFilters: [IsNotNull(start_time), GreaterThanOrEqual(start_time" in p
    single_day = plan(trips.where(days_filter(["2024-01-15"])).select("trip_id"))
    assert "GreaterThanOrEqual(start_time,2024-01-15T00:00)" in single_day


def test_scans_read_only_needed_columns(trips):
    p = plan(analyses.daily_trip_count(trips))
    assert "ReadSchema: struct<trip_id:string,start_time:timestamp_ntz>" in p


def test_global_top_k_uses_take_ordered(trips):
    assert "TakeOrderedAndProject" in plan(analyses.top_start_stations(trips))
    assert "TakeOrderedAndProject" in plan(analyses.most_common_route(trips))


def test_per_group_top_k_limits_before_the_shuffle(trips):
    assert "WindowGroupLimit" in plan(analyses.top_routes_per_start_station(trips))


@pytest.mark.parametrize(
    "fn",
    [
        analyses.daily_trip_count,
        analyses.busiest_hour_per_day,
        analyses.daily_ridership_summary,
        analyses.station_net_flow_daily,
        analyses.station_name_variants,
    ],
)
def test_no_python_in_analysis_plans(trips, fn):
    p = plan(fn(trips))
    assert "BatchEvalPython" not in p and "ArrowEvalPython" not in p and "PythonUDF" not in p
    assert "WholeStageCodegen" in p or "*(" in p or "AdaptiveSparkPlan" in p
