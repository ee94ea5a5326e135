"""Approximate aggregates and sampling over trips.

Distinct counts use HyperLogLog++ (``approx_count_distinct``) and quantiles the
Greenwald-Khanna sketch behind ``percentile_approx``: both merge partial sketches
map-side, so memory per group is fixed however many rows the group has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.functions.columns import month_start, trip_date
from ridelake.operators.ranking import top_k
from ridelake.schema import SOURCE_COLUMNS

# Relative standard deviation asked of the distinct-count sketches; 1% keeps the
# error of every group well inside 5%.
DISTINCT_RSD = 0.01
# Rank accuracy of the quantile sketch: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_daily_distinct_trips(trips: DataFrame) -> DataFrame:
    """Estimated distinct trip ids per start date (NULL start a group)."""
    return trips.groupBy(trip_date().alias("date")).agg(
        F.approx_count_distinct("trip_id", DISTINCT_RSD).alias("approx_trips")
    )


def approx_monthly_distinct_bikes(trips: DataFrame) -> DataFrame:
    """Estimated distinct bikes per month with rows (NULL start or bike left out)."""
    used = trips.where(F.col("start_time").isNotNull() & F.col("bikeid").isNotNull())
    return used.groupBy(month_start().alias("month_id")).agg(
        F.approx_count_distinct("bikeid", DISTINCT_RSD).alias("approx_bikes")
    )


def approx_duration_quantiles(trips: DataFrame) -> DataFrame:
    """Approximate median, 90th and 99th percentile duration per day; each is a value of that day."""
    timed = trips.where(F.col("start_time").isNotNull() & F.col("duration_minutes").isNotNull())
    q = F.percentile_approx("duration_minutes", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return timed.groupBy(trip_date().alias("date")).agg(q.alias("q")).select(
        "date",
        F.col("q")[0].cast("bigint").alias("p50"),
        F.col("q")[1].cast("bigint").alias("p90"),
        F.col("q")[2].cast("bigint").alias("p99"),
    )


def approx_top_routes(trips: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most frequent directed station pairs with their row counts.

    Route counts are exact: the number of distinct routes is bounded by the
    square of the station count, and the aggregation combines map-side, so an
    exact count costs no more than a sketch here and has zero error.  Ties break
    by start id, then end text, NULL first.
    """
    counts = trips.groupBy("start_station_id", "end_station_id").agg(F.count(F.lit(1)).alias("approx_trips"))
    return top_k(
        counts,
        k,
        [F.desc("approx_trips"), F.asc_nulls_first("start_station_id"), F.asc_nulls_first("end_station_id")],
    )


def trip_sample_per_day(trips: DataFrame, fraction: float = 0.01, seed: int = 17) -> DataFrame:
    """A Bernoulli sample of timed rows: each row kept with probability ``fraction``, by day.

    ``trips`` is read from files: a hash of the seed, the file's name with its partition
    folders and the row's place in it decides each row, so every day is sampled at the
    same rate and the same files give the same rows however the scan is split.
    """
    file = F.regexp_extract("_metadata.file_path", r"((?:[^/=]+=[^/]*/)*[^/]+)$", 1)
    place = F.xxhash64(F.lit(seed), file, F.col("_metadata.row_index"))
    chosen = F.pmod(place, F.lit(1 << 32)) < int(fraction * (1 << 32))
    return trips.where(chosen & F.col("start_time").isNotNull()).select(*SOURCE_COLUMNS, trip_date().alias("date"))
