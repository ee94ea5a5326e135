"""Data-quality views over the source trips and the station reference.

These find what would make loads or comparisons go wrong: repeated trip ids,
exact duplicate rows, end station ids that are not plain numbers, station ids the
reference does not know, and the NULL profile of each lake partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.functions.columns import (
    hour_text,
    is_canonical_station_text,
    month_start,
    station_number,
    strip_white_space,
    trip_date,
)
from ridelake.operators.joins import join_bounded
from ridelake.schema import SOURCE_COLUMNS


def duplicate_trip_ids(trips: DataFrame) -> DataFrame:
    """Trip ids (exact text) on two or more rows, with their row and distinct-version counts.

    Rows are first collapsed to distinct versions (all ten columns, NULLs equal),
    then counted per id; both steps aggregate map-side, so a hot id costs one row
    per task before the shuffle.
    """
    versions = (
        trips.where(F.col("trip_id").isNotNull())
        .groupBy(*SOURCE_COLUMNS)
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return (
        versions.groupBy("trip_id")
        .agg(F.sum("n").cast("bigint").alias("rows"), F.count(F.lit(1)).alias("versions"))
        .where(F.col("rows") >= 2)
    )


DUPLICATE_TRIP_IDS_SQL = """
WITH v AS (SELECT trip_id, subscriber_type, bikeid, start_time, start_station_id, start_station_name,
                  end_time, end_station_id, end_station_name, duration_minutes, count(*) AS n
           FROM trips WHERE trip_id IS NOT NULL GROUP BY ALL)
SELECT trip_id, CAST(sum(n) AS BIGINT) AS rows, count(*) AS versions FROM v GROUP BY 1 HAVING sum(n) >= 2
"""


def drop_exact_duplicate_trips(trips: DataFrame) -> DataFrame:
    """One row per distinct row over the ten source columns; NULL matches NULL."""
    return trips.select(*SOURCE_COLUMNS).dropDuplicates()


DROP_EXACT_DUPLICATE_TRIPS_SQL = """
SELECT DISTINCT trip_id, subscriber_type, bikeid, start_time, start_station_id, start_station_name,
       end_time, end_station_id, end_station_name, duration_minutes FROM trips
"""


def end_station_id_quarantine(trips: DataFrame) -> DataFrame:
    """Rows whose non-NULL end station id is not canonical, with the reason.

    Canonical means ASCII digits with no leading zero, sign or white space.
    ``non_numeric`` when the text without surrounding white space is not all
    digits, else ``non_canonical`` (zero-padded or space-padded numbers).
    """
    bad = trips.where(F.col("end_station_id").isNotNull() & ~is_canonical_station_text("end_station_id"))
    reason = F.when(
        strip_white_space("end_station_id").rlike("^[0-9]+$"), F.lit("non_canonical")
    ).otherwise(F.lit("non_numeric"))
    return bad.select(*SOURCE_COLUMNS, reason.alias("reason"))


def station_comparable(trips: DataFrame) -> DataFrame:
    """Rows safe for station comparisons: canonical or NULL end station ids only."""
    return trips.where(F.col("end_station_id").isNull() | is_canonical_station_text("end_station_id"))


END_STATION_ID_QUARANTINE_SQL = """
SELECT trip_id, subscriber_type, bikeid, start_time, start_station_id, start_station_name,
       end_time, end_station_id, end_station_name, duration_minutes,
       CASE WHEN regexp_full_match(regexp_replace(end_station_id, '^\\s+|\\s+$', '', 'g'), '[0-9]+')
            THEN 'non_canonical' ELSE 'non_numeric' END AS reason
FROM trips
WHERE end_station_id IS NOT NULL AND NOT regexp_full_match(end_station_id, '0|[1-9][0-9]*')
"""


def partition_null_profile(trips: DataFrame) -> DataFrame:
    """Per (date, two-digit hour): rows and NULL counts of the columns the analyses use."""
    checked = ["trip_id", "start_station_id", "end_station_id", "duration_minutes", "end_time"]
    return (
        trips.where(F.col("start_time").isNotNull())
        .groupBy(trip_date().alias("date"), hour_text().alias("hour"))
        .agg(
            F.count(F.lit(1)).alias("rows"),
            *[F.count_if(F.col(c).isNull()).alias(f"null_{c}") for c in checked],
        )
    )


PARTITION_NULL_PROFILE_SQL = """
SELECT CAST(start_time AS DATE) AS date, lpad(CAST(hour(start_time) AS VARCHAR), 2, '0') AS hour,
       count(*) AS rows,
       count(*) FILTER (WHERE trip_id IS NULL) AS null_trip_id,
       count(*) FILTER (WHERE start_station_id IS NULL) AS null_start_station_id,
       count(*) FILTER (WHERE end_station_id IS NULL) AS null_end_station_id,
       count(*) FILTER (WHERE duration_minutes IS NULL) AS null_duration_minutes,
       count(*) FILTER (WHERE end_time IS NULL) AS null_end_time
FROM trips WHERE start_time IS NOT NULL GROUP BY 1, 2
"""


def unknown_station_references(trips: DataFrame, stations: DataFrame) -> DataFrame:
    """Station ids used by trips (as start, or as an end id naming a station) that ``stations`` lacks.

    References are counted per (role, id) before the anti-join, so the join sees
    one row per distinct station id rather than one per trip.
    """
    starts = trips.where(F.col("start_station_id").isNotNull()).select(
        F.lit("start").alias("role"), F.col("start_station_id").alias("station_id")
    )
    ends = trips.select(F.lit("end").alias("role"), station_number("end_station_id").alias("station_id")).where(
        F.col("station_id").isNotNull()
    )
    refs = starts.unionByName(ends).groupBy("role", "station_id").agg(F.count(F.lit(1)).alias("trip_rows"))
    known = stations.select("station_id").distinct()
    return join_bounded(refs, known, on="station_id", how="left_anti").select("role", "station_id", "trip_rows")


UNKNOWN_STATION_REFERENCES_SQL = """
WITH r AS (
  SELECT 'start' AS role, start_station_id AS station_id FROM trips WHERE start_station_id IS NOT NULL
  UNION ALL
  SELECT 'end', TRY_CAST(end_station_id AS BIGINT) FROM trips
  WHERE regexp_full_match(end_station_id, '[0-9]+') AND TRY_CAST(end_station_id AS BIGINT) IS NOT NULL)
SELECT role, station_id, count(*) AS trip_rows FROM r
WHERE station_id NOT IN (SELECT station_id FROM stations) GROUP BY 1, 2
"""


def trips_by_council_district(trips: DataFrame, stations: DataFrame) -> DataFrame:
    """Monthly rows per council district of the start station; unknown stations form a NULL district.

    Trips are first reduced to (station, month) counts, so the join with the
    station reference touches one row per station and month.
    """
    per_station = (
        trips.where(F.col("start_time").isNotNull())
        .groupBy("start_station_id", month_start().alias("month_id"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    districts = stations.select(F.col("station_id").alias("start_station_id"), "council_district")
    joined = join_bounded(per_station, districts, on="start_station_id", how="left")
    return joined.groupBy("council_district", "month_id").agg(F.sum("n").cast("bigint").alias("trip_rows"))


TRIPS_BY_COUNCIL_DISTRICT_SQL = """
SELECT s.council_district, CAST(date_trunc('month', CAST(t.start_time AS DATE)) AS DATE) AS month_id,
       count(*) AS trip_rows
FROM trips t LEFT JOIN stations s ON s.station_id = t.start_station_id
WHERE t.start_time IS NOT NULL GROUP BY 1, 2
"""
