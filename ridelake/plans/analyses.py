"""Ridership analyses over the trip table.

Each function takes a trips ``DataFrame`` (the source table or the registered lake
table) and returns a small result ``DataFrame``.  The first twelve answer the
nine classic questions asked of the lake table; three of those questions' SQL
computes something other than its title, so each such title also has a variant
(``avg_trips_by_hour_of_day``, ``busiest_hour_of_day``, ``busiest_day``).

Conventions shared by all of them:

* A row's day is the calendar date of ``start_time`` (UTC); rows with NULL
  ``start_time`` form a NULL-date group unless a function says they are left out.
* Distinct trips count distinct non-NULL ``trip_id`` texts exactly: no trimming,
  so ``' 12'`` and ``'12'`` are different trips.
* Row counts include repeated rows; NULL keys form their own groups.
* Every ranking states its tie rule (see ``ridelake.operators.ranking``).

The ``*_SQL`` constants state the same results in DuckDB SQL over a view named
``trips``; the tests compare both.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.functions.columns import (
    hour_of_day,
    hour_start,
    hour_text,
    month_start,
    station_number,
    trip_date,
    weekday_iso,
)
from ridelake.operators.ranking import first_per_group, top_k, top_k_per_group


def daily_trip_count(trips: DataFrame) -> DataFrame:
    """Distinct trips per day."""
    return trips.groupBy(trip_date().alias("date")).agg(
        F.count_distinct("trip_id").alias("daily_total_count_trip")
    )


DAILY_TRIP_COUNT_SQL = """
SELECT CAST(start_time AS DATE) AS date, count(DISTINCT trip_id) AS daily_total_count_trip
FROM trips GROUP BY 1
"""


def daily_avg_duration(trips: DataFrame) -> DataFrame:
    """Mean ``duration_minutes`` per day over rows with a duration; NULL if none."""
    return trips.groupBy(trip_date().alias("date")).agg(
        F.avg("duration_minutes").alias("daily_average_duration_minutes")
    )


DAILY_AVG_DURATION_SQL = """
SELECT CAST(start_time AS DATE) AS date, avg(duration_minutes) AS daily_average_duration_minutes
FROM trips GROUP BY 1
"""


def top_start_stations(trips: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` start stations with the most rows; ties by station id, NULL first."""
    counts = trips.groupBy("start_station_id").agg(F.count(F.lit(1)).alias("trip_count"))
    return top_k(counts, k, [F.desc("trip_count"), F.asc_nulls_first("start_station_id")])


TOP_START_STATIONS_SQL = """
SELECT start_station_id, count(*) AS trip_count FROM trips GROUP BY 1
ORDER BY trip_count DESC, start_station_id ASC NULLS FIRST LIMIT 5
"""


def _rows_per_day_hour(trips: DataFrame) -> DataFrame:
    return trips.groupBy(trip_date().alias("date"), hour_of_day().alias("hour")).agg(
        F.count(F.lit(1)).alias("n")
    )


def daily_avg_trips_per_hour(trips: DataFrame) -> DataFrame:
    """Per day, the mean row count over the hours of that day that have rows.

    Hours without rows do not exist, so the divisor is the number of non-empty
    hours rather than 24.
    """
    return (
        _rows_per_day_hour(trips)
        .groupBy("date")
        .agg(F.avg("n").alias("daily_hourly_average_trip"))
    )


def avg_trips_by_hour_of_day(trips: DataFrame) -> DataFrame:
    """Per hour of day, the mean row count over the dates on which that hour has rows."""
    return (
        _rows_per_day_hour(trips)
        .groupBy(F.col("hour").alias("hour_of_day"))
        .agg(F.avg("n").alias("average_trip_count"))
    )


AVG_TRIPS_BY_HOUR_OF_DAY_SQL = """
WITH base AS (
  SELECT CAST(start_time AS DATE) AS date, hour(start_time) AS h, count(*) AS n
  FROM trips GROUP BY 1, 2)
SELECT CAST(h AS BIGINT) AS hour_of_day, avg(n) AS average_trip_count FROM base GROUP BY 1
"""


def route_counts(trips: DataFrame) -> DataFrame:
    """Rows per directed (start station, end station) pair; end ids compared as exact text."""
    return trips.groupBy("start_station_id", "end_station_id").agg(F.count(F.lit(1)).alias("trips"))


ROUTE_COUNTS_SQL = """
SELECT start_station_id, end_station_id, count(*) AS trips FROM trips GROUP BY 1, 2
"""


def most_common_route(trips: DataFrame) -> DataFrame:
    """The directed station pair with the most rows; ties by start id, then end text, NULL first."""
    counts = route_counts(trips).withColumnRenamed("trips", "total_trip_route_count")
    return top_k(
        counts,
        1,
        [
            F.desc("total_trip_route_count"),
            F.asc_nulls_first("start_station_id"),
            F.asc_nulls_first("end_station_id"),
        ],
    )


MOST_COMMON_ROUTE_SQL = """
SELECT start_station_id, end_station_id, count(*) AS total_trip_route_count FROM trips
GROUP BY 1, 2
ORDER BY 3 DESC, start_station_id ASC NULLS FIRST, end_station_id ASC NULLS FIRST LIMIT 1
"""


def monthly_trip_count(trips: DataFrame) -> DataFrame:
    """Distinct trips per calendar month of the start date."""
    return trips.groupBy(month_start().alias("month_id")).agg(
        F.count_distinct("trip_id").alias("monthly_total_count_trip")
    )


MONTHLY_TRIP_COUNT_SQL = """
SELECT CAST(date_trunc('month', CAST(start_time AS DATE)) AS DATE) AS month_id,
       count(DISTINCT trip_id) AS monthly_total_count_trip
FROM trips GROUP BY 1
"""


def longest_avg_duration_station(trips: DataFrame, station_col: str = "end_station_id") -> DataFrame:
    """The station (by default the end station) whose rows have the highest mean duration.

    Groups whose mean is NULL rank last; ties go to the smallest station value,
    NULL first.
    """
    avgs = trips.groupBy(station_col).agg(F.avg("duration_minutes").alias("average_duration_minutes"))
    return top_k(
        avgs, 1, [F.desc_nulls_last("average_duration_minutes"), F.asc_nulls_first(station_col)]
    )


LONGEST_AVG_DURATION_STATION_SQL = """
SELECT end_station_id, avg(duration_minutes) AS average_duration_minutes FROM trips
GROUP BY 1 ORDER BY 2 DESC NULLS LAST, end_station_id ASC NULLS FIRST LIMIT 1
"""


def busiest_hour_per_day(trips: DataFrame) -> DataFrame:
    """Per day, the clock hour (as an hour-start timestamp) with the most distinct trips.

    Ties go to the earliest hour.  The NULL-date group yields a NULL hour.
    """
    hourly = trips.groupBy(trip_date().alias("date"), hour_start().alias("hour_start")).agg(
        F.count_distinct("trip_id").alias("hourly_total_trip")
    )
    return first_per_group(
        hourly,
        ["date"],
        [("hourly_total_trip", "desc"), ("hour_start", "asc")],
        ["hour_start", "hourly_total_trip"],
    )


def busiest_hour_of_day(trips: DataFrame) -> DataFrame:
    """The hour 0 to 23 with the most distinct trips over all days; ties to the smallest hour, NULL first."""
    counts = trips.groupBy(hour_of_day().alias("hour_of_day")).agg(
        F.count_distinct("trip_id").alias("trip_count")
    )
    return top_k(counts, 1, [F.desc("trip_count"), F.asc_nulls_first("hour_of_day")])


BUSIEST_HOUR_OF_DAY_SQL = """
SELECT CAST(hour(start_time) AS BIGINT) AS hour_of_day, count(DISTINCT trip_id) AS trip_count
FROM trips GROUP BY 1 ORDER BY 2 DESC, 1 ASC NULLS FIRST LIMIT 1
"""


def _daily_totals(trips: DataFrame) -> DataFrame:
    return daily_trip_count(trips).withColumnRenamed("daily_total_count_trip", "daily_total_trip")


def quietest_day(trips: DataFrame) -> DataFrame:
    """The day with the fewest distinct trips; ties to the earliest date, NULL first."""
    return top_k(_daily_totals(trips), 1, [F.asc("daily_total_trip"), F.asc_nulls_first("date")])


QUIETEST_DAY_SQL = """
SELECT CAST(start_time AS DATE) AS date, count(DISTINCT trip_id) AS daily_total_trip FROM trips
GROUP BY 1 ORDER BY 2 ASC, 1 ASC NULLS FIRST LIMIT 1
"""


def busiest_day(trips: DataFrame) -> DataFrame:
    """The day with the most distinct trips; ties to the earliest date, NULL first."""
    return top_k(_daily_totals(trips), 1, [F.desc("daily_total_trip"), F.asc_nulls_first("date")])


BUSIEST_DAY_SQL = """
SELECT CAST(start_time AS DATE) AS date, count(DISTINCT trip_id) AS daily_total_trip FROM trips
GROUP BY 1 ORDER BY 2 DESC, 1 ASC NULLS FIRST LIMIT 1
"""


# ---------------------------------------------------------------------------
# Further daily, hourly and station views.  These leave out rows with NULL
# start_time unless stated otherwise.
# ---------------------------------------------------------------------------


def _timed(trips: DataFrame) -> DataFrame:
    return trips.where(F.col("start_time").isNotNull())


def hourly_trip_series(trips: DataFrame) -> DataFrame:
    """Rows and distinct trips for every non-empty (date, two-digit hour), the lake's partition grain."""
    return _timed(trips).groupBy(trip_date().alias("date"), hour_text().alias("hour")).agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("trip_id").alias("distinct_trips")
    )


HOURLY_TRIP_SERIES_SQL = """
SELECT CAST(start_time AS DATE) AS date, lpad(CAST(hour(start_time) AS VARCHAR), 2, '0') AS hour,
       count(*) AS rows, count(DISTINCT trip_id) AS distinct_trips
FROM trips WHERE start_time IS NOT NULL GROUP BY 1, 2
"""


def daily_ridership_summary(trips: DataFrame) -> DataFrame:
    """One row per day: rows, distinct trips, mean duration, active hours and the busiest hour.

    The hourly aggregate is computed once; day totals that are additive come from
    it, and only the day's distinct trip count needs its own pass because a trip
    id can repeat across hours.
    """
    base = _timed(trips).select(
        trip_date().alias("date"), hour_of_day().alias("hour"), "trip_id", "duration_minutes"
    )
    hourly = base.groupBy("date", "hour").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("duration_minutes").alias("dur_sum"),
        F.count("duration_minutes").alias("dur_n"),
        F.count_distinct("trip_id").alias("hour_trips"),
    )
    per_day = hourly.groupBy("date").agg(
        F.sum("rows").alias("trip_rows"),
        (F.sum("dur_sum") / F.sum("dur_n")).alias("avg_duration_minutes"),
        F.count(F.lit(1)).alias("active_hours"),
        F.min(F.struct((-F.col("hour_trips")).alias("neg"), F.col("hour"), F.col("hour_trips"))).alias(
            "best"
        ),
    )
    distinct_per_day = base.groupBy("date").agg(F.count_distinct("trip_id").alias("distinct_trips"))
    return per_day.join(distinct_per_day, "date").select(
        "date",
        "trip_rows",
        "distinct_trips",
        "avg_duration_minutes",
        "active_hours",
        F.col("best.hour").alias("busiest_hour"),
        F.col("best.hour_trips").alias("busiest_hour_trips"),
    )


DAILY_RIDERSHIP_SUMMARY_SQL = """
WITH t AS (SELECT CAST(start_time AS DATE) AS date, hour(start_time) AS h, trip_id, duration_minutes
           FROM trips WHERE start_time IS NOT NULL),
d AS (SELECT date, count(*) AS trip_rows, count(DISTINCT trip_id) AS distinct_trips,
             avg(duration_minutes) AS avg_duration_minutes, count(DISTINCT h) AS active_hours
      FROM t GROUP BY 1),
hh AS (SELECT date, h, count(DISTINCT trip_id) AS c FROM t GROUP BY 1, 2
       QUALIFY row_number() OVER (PARTITION BY date ORDER BY c DESC, h ASC) = 1)
SELECT d.date, trip_rows, distinct_trips, avg_duration_minutes, active_hours,
       CAST(h AS BIGINT) AS busiest_hour, c AS busiest_hour_trips
FROM d JOIN hh USING (date)
"""


def top_routes_per_start_station(trips: DataFrame, k: int = 3) -> DataFrame:
    """For each start station, its ``k`` most frequent end stations (exact text, NULL a group)."""
    counts = route_counts(trips.where(F.col("start_station_id").isNotNull()))
    ranked = top_k_per_group(
        counts, ["start_station_id"], k, [F.desc("trips"), F.asc_nulls_first("end_station_id")]
    )
    return ranked.select("start_station_id", "rank", "end_station_id", "trips")


TOP_ROUTES_PER_START_STATION_SQL = """
WITH c AS (SELECT start_station_id, end_station_id, count(*) AS trips FROM trips
           WHERE start_station_id IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY start_station_id
                                   ORDER BY trips DESC, end_station_id ASC NULLS FIRST) AS rank FROM c)
SELECT start_station_id, rank, end_station_id, trips FROM r WHERE rank <= 3
"""


def monthly_top_start_stations(trips: DataFrame, k: int = 5) -> DataFrame:
    """For each month, the ``k`` start stations with the most rows, NULL station a group."""
    counts = _timed(trips).groupBy(month_start().alias("month_id"), "start_station_id").agg(
        F.count(F.lit(1)).alias("trips")
    )
    ranked = top_k_per_group(
        counts, ["month_id"], k, [F.desc("trips"), F.asc_nulls_first("start_station_id")]
    )
    return ranked.select("month_id", "rank", "start_station_id", "trips")


MONTHLY_TOP_START_STATIONS_SQL = """
WITH c AS (SELECT CAST(date_trunc('month', CAST(start_time AS DATE)) AS DATE) AS month_id,
                  start_station_id, count(*) AS trips
           FROM trips WHERE start_time IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY month_id
                                   ORDER BY trips DESC, start_station_id ASC NULLS FIRST) AS rank FROM c)
SELECT month_id, rank, start_station_id, trips FROM r WHERE rank <= 5
"""


def station_daily_departures(trips: DataFrame) -> DataFrame:
    """Rows leaving each start station (NULL a group) on each day."""
    return _timed(trips).groupBy("start_station_id", trip_date().alias("date")).agg(
        F.count(F.lit(1)).alias("departures")
    )


STATION_DAILY_DEPARTURES_SQL = """
SELECT start_station_id, CAST(start_time AS DATE) AS date, count(*) AS departures
FROM trips WHERE start_time IS NOT NULL GROUP BY 1, 2
"""


def station_net_flow_daily(trips: DataFrame) -> DataFrame:
    """Per station and day: departures, arrivals and arrivals minus departures.

    Departures count on the start date, arrivals on the end date.  An end id names a
    station only when it is ASCII digits (leading zeros allowed).  The two sides are
    stacked and summed in one aggregation, so one shuffle serves both.
    """
    dep = trips.where(F.col("start_station_id").isNotNull() & F.col("start_time").isNotNull()).select(
        F.col("start_station_id").alias("station_id"),
        trip_date("start_time").alias("date"),
        F.lit(1).alias("d"),
        F.lit(0).alias("a"),
    )
    arr = (
        trips.select(station_number("end_station_id").alias("station_id"), trip_date("end_time").alias("date"))
        .where(F.col("station_id").isNotNull() & F.col("date").isNotNull())
        .select("station_id", "date", F.lit(0).alias("d"), F.lit(1).alias("a"))
    )
    return (
        dep.unionByName(arr)
        .groupBy("station_id", "date")
        .agg(F.sum("d").cast("bigint").alias("departures"), F.sum("a").cast("bigint").alias("arrivals"))
        .withColumn("net", F.col("arrivals") - F.col("departures"))
    )


STATION_NET_FLOW_DAILY_SQL = """
WITH ev AS (
  SELECT start_station_id AS station_id, CAST(start_time AS DATE) AS date, 1 AS d, 0 AS a
  FROM trips WHERE start_station_id IS NOT NULL AND start_time IS NOT NULL
  UNION ALL
  SELECT TRY_CAST(end_station_id AS BIGINT), CAST(end_time AS DATE), 0, 1
  FROM trips WHERE regexp_full_match(end_station_id, '[0-9]+') AND end_time IS NOT NULL
    AND TRY_CAST(end_station_id AS BIGINT) IS NOT NULL)
SELECT station_id, date, CAST(sum(d) AS BIGINT) AS departures, CAST(sum(a) AS BIGINT) AS arrivals,
       CAST(sum(a) - sum(d) AS BIGINT) AS net
FROM ev GROUP BY 1, 2
"""


def day_of_week_profile(trips: DataFrame) -> DataFrame:
    """Average rows per weekday (1 = Monday) over the dates that have rows."""
    return (
        _timed(trips)
        .groupBy(weekday_iso().alias("weekday"))
        .agg(F.count_distinct(trip_date()).alias("days"), F.count(F.lit(1)).alias("trip_rows"))
        .withColumn("avg_rows_per_day", F.col("trip_rows") / F.col("days"))
    )


DAY_OF_WEEK_PROFILE_SQL = """
SELECT CAST(isodow(start_time) AS BIGINT) AS weekday, count(DISTINCT CAST(start_time AS DATE)) AS days,
       count(*) AS trip_rows, count(*) / count(DISTINCT CAST(start_time AS DATE)) AS avg_rows_per_day
FROM trips WHERE start_time IS NOT NULL GROUP BY 1
"""


def subscriber_type_daily(trips: DataFrame) -> DataFrame:
    """Rows and distinct trips per day and exact subscriber-type text (NULL a group)."""
    return _timed(trips).groupBy(trip_date().alias("date"), "subscriber_type").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("trip_id").alias("distinct_trips")
    )


SUBSCRIBER_TYPE_DAILY_SQL = """
SELECT CAST(start_time AS DATE) AS date, subscriber_type, count(*) AS rows,
       count(DISTINCT trip_id) AS distinct_trips
FROM trips WHERE start_time IS NOT NULL GROUP BY 1, 2
"""


def bike_daily_usage(trips: DataFrame) -> DataFrame:
    """Rows and ridden minutes per bike and day; minutes is NULL when no row has a duration."""
    return (
        _timed(trips)
        .where(F.col("bikeid").isNotNull())
        .groupBy("bikeid", trip_date().alias("date"))
        .agg(F.count(F.lit(1)).alias("trips"), F.sum("duration_minutes").alias("minutes"))
    )


BIKE_DAILY_USAGE_SQL = """
SELECT bikeid, CAST(start_time AS DATE) AS date, count(*) AS trips,
       CAST(sum(duration_minutes) AS BIGINT) AS minutes
FROM trips WHERE start_time IS NOT NULL AND bikeid IS NOT NULL GROUP BY 1, 2
"""


def round_trip_share(trips: DataFrame) -> DataFrame:
    """Per day, the share of rows whose end id text equals the start id's decimal text."""
    considered = _timed(trips).where(
        F.col("start_station_id").isNotNull() & F.col("end_station_id").isNotNull()
    )
    is_round = (F.col("end_station_id") == F.col("start_station_id").cast("string")).cast("int")
    return (
        considered.groupBy(trip_date().alias("date"))
        .agg(F.count(F.lit(1)).alias("considered"), F.sum(is_round).cast("bigint").alias("round_trips"))
        .withColumn("share", F.col("round_trips") / F.col("considered"))
    )


ROUND_TRIP_SHARE_SQL = """
SELECT CAST(start_time AS DATE) AS date, count(*) AS considered,
       CAST(sum(CASE WHEN end_station_id = CAST(start_station_id AS VARCHAR) THEN 1 ELSE 0 END) AS BIGINT)
         AS round_trips,
       sum(CASE WHEN end_station_id = CAST(start_station_id AS VARCHAR) THEN 1 ELSE 0 END) / count(*) AS share
FROM trips
WHERE start_time IS NOT NULL AND start_station_id IS NOT NULL AND end_station_id IS NOT NULL
GROUP BY 1
"""


def station_name_variants(trips: DataFrame) -> DataFrame:
    """Per start station: how many exact name texts trips record and the most common one.

    Ties for the most common name go to the smallest text by code point.
    """
    named = trips.where(F.col("start_station_id").isNotNull() & F.col("start_station_name").isNotNull())
    per_name = named.groupBy("start_station_id", "start_station_name").agg(F.count(F.lit(1)).alias("n"))
    return per_name.groupBy("start_station_id").agg(
        F.count(F.lit(1)).alias("names"),
        F.min(F.struct((-F.col("n")).alias("neg"), F.col("start_station_name"), F.col("n"))).alias("best"),
    ).select(
        "start_station_id",
        "names",
        F.col("best.start_station_name").alias("top_name"),
        F.col("best.n").alias("top_name_rows"),
    )


STATION_NAME_VARIANTS_SQL = """
WITH c AS (SELECT start_station_id, start_station_name, count(*) AS n FROM trips
           WHERE start_station_id IS NOT NULL AND start_station_name IS NOT NULL GROUP BY 1, 2)
SELECT start_station_id, count(*) AS names,
       arg_min(start_station_name, (-n, start_station_name)) AS top_name, max(n) AS top_name_rows
FROM c GROUP BY 1
"""


def daily_trip_count_in_range(trips: DataFrame, first: str | dt.date, last: str | dt.date) -> DataFrame:
    """Distinct trips per day for days ``first`` to ``last`` inclusive.

    The filter is a half-open range on ``start_time`` itself, so it reaches the
    Parquet scan as pushed min/max predicates (and prunes lake partitions when the
    input is the lake, whose ``date`` column is derived from ``start_time``).
    """
    lo = F.lit(str(first)).cast("date").cast("timestamp_ntz")
    hi = F.date_add(F.lit(str(last)).cast("date"), 1).cast("timestamp_ntz")
    in_range = trips.where((F.col("start_time") >= lo) & (F.col("start_time") < hi))
    if "date" in trips.columns:
        in_range = in_range.where(
            F.col("date").between(F.lit(str(first)).cast("date"), F.lit(str(last)).cast("date"))
        )
    return daily_trip_count(in_range)


def daily_trip_count_in_range_sql(first: str, last: str) -> str:
    """DuckDB SQL for ``daily_trip_count_in_range`` over the given inclusive day range."""
    return f"""
SELECT CAST(start_time AS DATE) AS date, count(DISTINCT trip_id) AS daily_total_count_trip FROM trips
WHERE CAST(start_time AS DATE) BETWEEN DATE '{first}' AND DATE '{last}' GROUP BY 1
"""


def station_flow_imbalance_weekly(trips: DataFrame) -> DataFrame:
    """Per station and ISO week (Monday start): departures, arrivals, net, and days ending in deficit.

    Built on the daily net flow, so arrivals count on their end date and end ids
    name a station only when they are ASCII digits.  ``deficit_days`` counts the
    days of the week on which the station lost more bikes than it received, which
    is where rebalancing crews are needed.
    """
    daily = station_net_flow_daily(trips)
    return daily.groupBy("station_id", F.date_trunc("week", F.col("date")).cast("date").alias("week_start")).agg(
        F.sum("departures").cast("bigint").alias("departures"),
        F.sum("arrivals").cast("bigint").alias("arrivals"),
        F.sum("net").cast("bigint").alias("net"),
        F.count_if(F.col("net") < 0).alias("deficit_days"),
    )


STATION_FLOW_IMBALANCE_WEEKLY_SQL = (
    "WITH daily AS ("
    + STATION_NET_FLOW_DAILY_SQL
    + """)
SELECT station_id, CAST(date_trunc('week', date) AS DATE) AS week_start, CAST(sum(departures) AS BIGINT) AS departures,
       CAST(sum(arrivals) AS BIGINT) AS arrivals, CAST(sum(net) AS BIGINT) AS net,
       count(*) FILTER (WHERE net < 0) AS deficit_days
FROM daily GROUP BY 1, 2
"""
)


# Characters folded before grouping pass types: full-width forms U+FF01..U+FF5E map onto
# ASCII U+0021..U+007E; the ideographic space U+3000 and the no-break space U+00A0 map onto a space.
FULL_WIDTH_FORMS = "".join(chr(0xFF01 + i) for i in range(94)) + "\u3000\u00a0"
ASCII_FORMS = "".join(chr(0x21 + i) for i in range(94)) + "  "


def canonical_pass(col: str = "subscriber_type"):
    """Pass type folded for grouping: full-width forms to ASCII, runs of spaces to one, trimmed, lower case."""
    folded = F.translate(F.col(col), FULL_WIDTH_FORMS, ASCII_FORMS)
    return F.lower(F.trim(F.regexp_replace(folded, " +", " ")))


def pass_type_daily(trips: DataFrame) -> DataFrame:
    """Per day and canonical pass type: rows, distinct trips and how many raw spellings were merged.

    Operators type pass names with varying case, spacing and full-width letters;
    folding them shows the true product mix.  NULL pass types stay one group.
    """
    timed = _timed(trips).select(
        trip_date().alias("date"), canonical_pass().alias("pass_type"), "subscriber_type", "trip_id"
    )
    return timed.groupBy("date", "pass_type").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("trip_id").alias("distinct_trips"),
        F.count_distinct("subscriber_type").alias("spellings"),
    )


PASS_TYPE_DAILY_SQL = (
    "SELECT CAST(start_time AS DATE) AS date, lower(trim(regexp_replace(translate(subscriber_type, '"
    + FULL_WIDTH_FORMS
    + "', '"
    + ASCII_FORMS.replace("'", "''")
    + """'), ' +', ' ', 'g'))) AS pass_type,
       count(*) AS rows, count(DISTINCT trip_id) AS distinct_trips, count(DISTINCT subscriber_type) AS spellings
FROM trips WHERE start_time IS NOT NULL GROUP BY 1, 2
"""
)
