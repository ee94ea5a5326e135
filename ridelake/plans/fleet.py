"""Running the fleet: where bikes run short, who moves them, how many are needed and who rides again."""

from __future__ import annotations

from math import degrees

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridelake.functions.columns import hour_start, month_start, trip_date
from ridelake.operators.joins import join_bounded
from ridelake.operators.neighbours import consecutive_pairs
from ridelake.plans.analyses import station_net_flow_daily
from ridelake.plans.curation import build_curated_trips
from ridelake.sources.tables import read_table, read_trips

EARTH_RADIUS_KM = 6371.0


def great_circle_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Distance between two points given in degrees, by the haversine formula."""
    a = F.pow(F.sin(F.radians(lat2 - lat1) / 2), 2) + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * F.pow(
        F.sin(F.radians(lon2 - lon1) / 2), 2
    )
    return 2 * EARTH_RADIUS_KM * F.asin(F.least(F.sqrt(a), F.lit(1.0)))


def nearby_stations(stations: DataFrame, radius_km: float) -> DataFrame:
    """Pairs of different stations at most ``radius_km`` apart.

    Stations meet through bands of latitude a little wider than the radius, so each is
    compared with those of its own band and the two beside it only.
    """
    width = degrees(max(radius_km, 0.001) / EARTH_RADIUS_KM) * 1.001
    placed = stations.where("latitude IS NOT NULL AND longitude IS NOT NULL")
    band = F.floor(F.col("latitude") / width)
    here = placed.select("station_id", F.col("latitude").alias("lat"), F.col("longitude").alias("lon"), band.alias("band"))
    there = placed.select(
        F.col("station_id").alias("donor_station_id"),
        "latitude",
        "longitude",
        F.explode(F.array(band - 1, band, band + 1)).alias("band"),
    )
    distance = great_circle_km(F.col("lat"), F.col("lon"), F.col("latitude"), F.col("longitude"))
    return (
        here.join(there, "band")
        .where("station_id != donor_station_id")
        .select("station_id", "donor_station_id", distance.alias("distance_km"))
        .where(F.col("distance_km") <= radius_km)
    )


def station_rebalancing_plan(spark: SparkSession, tables_dir: str, radius_km: float = 1.0) -> DataFrame:
    """Per day, each station that lost more bikes than it has docks, with the nearby stations that gained bikes.

    A station without such a neighbour has one row without a donor.  Trips of event
    crowds count beside the ordinary ones.
    """
    stations = read_table(spark, tables_dir, "stations")
    trips = read_trips(spark, tables_dir).unionByName(read_table(spark, tables_dir, "event_trips"))
    flows = join_bounded(station_net_flow_daily(trips), stations.select("station_id", "number_of_docks"), "station_id")
    flows = flows.where("net > 0 OR -net > number_of_docks").checkpoint()
    short = flows.where("-net > number_of_docks").select("date", "station_id", (-F.col("net")).alias("shortage"))
    donors = flows.where("net > 0").select("date", F.col("station_id").alias("donor_station_id"), F.col("net").alias("surplus"))
    offers = (
        short.select("date", "station_id")
        .join(nearby_stations(stations, radius_km), "station_id")
        .join(donors, ["date", "donor_station_id"])
    )
    return short.join(offers, ["date", "station_id"], "left").select(
        "date", "station_id", "donor_station_id", "shortage", "surplus", "distance_km"
    )


STATION_REBALANCING_PLAN_SQL = """
WITH t AS (SELECT start_station_id, start_time, end_station_id, end_time FROM trips
           UNION ALL SELECT start_station_id, start_time, end_station_id, end_time FROM event_trips),
ev AS (SELECT start_station_id AS station_id, CAST(start_time AS DATE) AS date, -1 AS net FROM t
       UNION ALL SELECT TRY_CAST(end_station_id AS BIGINT), CAST(end_time AS DATE), 1 FROM t
       WHERE regexp_full_match(end_station_id, '[0-9]+')),
f AS (SELECT station_id, date, CAST(sum(net) AS BIGINT) AS net FROM ev WHERE date IS NOT NULL GROUP BY 1, 2),
s AS (SELECT f.*, number_of_docks, radians(latitude) AS lat, radians(longitude) AS lon FROM f JOIN stations USING (station_id)),
p AS (SELECT a.date, a.station_id, b.station_id AS donor_station_id, b.net AS surplus,
             6371 * 2 * asin(least(1, sqrt(pow(sin((a.lat - b.lat) / 2), 2)
                                           + cos(a.lat) * cos(b.lat) * pow(sin((a.lon - b.lon) / 2), 2)))) AS distance_km
      FROM s a JOIN s b ON a.date = b.date AND b.net > 0 AND -a.net > a.number_of_docks)
SELECT s.date, s.station_id, p.donor_station_id, -s.net AS shortage, p.surplus, p.distance_km
FROM s LEFT JOIN p ON p.date = s.date AND p.station_id = s.station_id AND p.distance_km <= 1
WHERE -s.net > s.number_of_docks
"""


def station_outage_minutes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per station and day, the minutes observed, without a bike to take and without a free dock.

    A report holds until the station's next later one; of reports for the same moment the
    one with the largest id counts.  Time past midnight belongs to the next day.
    """
    reports = (
        read_table(spark, tables_dir, "dock_reports")
        .groupBy("station_id", "reported_at")
        .agg(F.max(F.struct("report_id", "bikes_available", "docks_available")).alias("r"))
        .select("station_id", "reported_at", "r.bikes_available", "r.docks_available")
    )
    spans = consecutive_pairs(reports, "station_id", ["reported_at"], ["bikes_available", "docks_available"]).select(
        "station_id", "earlier.*", F.col("later.reported_at").alias("until")
    )
    days = spans.withColumn("date", F.explode(F.sequence(F.to_date("reported_at"), F.to_date("until"))))
    start = F.greatest("reported_at", F.col("date").cast("timestamp_ntz"))
    end = F.least("until", F.date_add("date", 1).cast("timestamp_ntz"))
    seconds = (end - start).cast("interval second").cast("decimal(18,6)")
    held = days.withColumn("s", seconds).where("s > 0")

    def minutes(part: Column) -> Column:
        return F.sum(part).cast("double") / 60

    return held.groupBy("station_id", "date").agg(
        minutes(F.col("s")).alias("observed_minutes"),
        minutes(F.when(F.col("bikes_available") == 0, F.col("s")).otherwise(0)).alias("empty_minutes"),
        minutes(F.when(F.col("docks_available") == 0, F.col("s")).otherwise(0)).alias("full_minutes"),
    )


STATION_OUTAGE_MINUTES_SQL = """
WITH r AS (SELECT station_id, reported_at, arg_max(report_id, report_id) AS report_id FROM dock_reports GROUP BY 1, 2),
h AS (SELECT d.*, lead(d.reported_at) OVER (PARTITION BY d.station_id ORDER BY d.reported_at) AS until
      FROM dock_reports d JOIN r USING (report_id)),
days AS (SELECT *, unnest(generate_series(date_trunc('day', reported_at), until, INTERVAL 1 DAY)) AS day FROM h),
m AS (SELECT station_id, CAST(day AS DATE) AS date, bikes_available, docks_available,
             date_diff('microsecond', greatest(reported_at, day), least(until, day + INTERVAL 1 DAY)) AS held FROM days)
SELECT station_id, date, sum(held) / 6e7 AS observed_minutes,
       coalesce(sum(held) FILTER (WHERE bikes_available = 0), 0) / 6e7 AS empty_minutes,
       coalesce(sum(held) FILTER (WHERE docks_available = 0), 0) / 6e7 AS full_minutes
FROM m WHERE held > 0 GROUP BY 1, 2
"""


def bike_relocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Moves of bikes that no trip explains: a bike's next trip starts elsewhere than its last one ended.

    Nothing is said where either station is unknown.
    """
    trips = build_curated_trips(spark, tables_dir).where("bikeid IS NOT NULL")
    pairs = consecutive_pairs(trips, "bikeid", ["start_time", "trip_id"], ["start_station_id", "end_time", "end_station_id"])
    return pairs.where("earlier.end_station_id != later.start_station_id").select(
        "later.trip_id",
        "bikeid",
        F.col("earlier.end_station_id").alias("from_station_id"),
        F.col("later.start_station_id").alias("to_station_id"),
        F.col("earlier.end_time").alias("left_after"),
        F.col("later.start_time").alias("found_at"),
    )


def peak_trips_under_way(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day with a trip start, the most trips under way at one moment and the first such moment.

    Starts and ends are netted per moment; running totals are taken within each hour, on top
    of the total of all earlier hours.  Midnight is always a moment, as trips may run across it.
    """
    start, end = F.col("start_time"), F.col("end_time")
    moments = F.array(
        F.struct(start.alias("at"), F.lit(1).alias("change"), F.lit(1).alias("starts")),
        F.struct(end.alias("at"), F.lit(-1).alias("change"), F.lit(0).alias("starts")),
        F.struct(trip_date(start).cast("timestamp_ntz").alias("at"), F.lit(0).alias("change"), F.lit(0).alias("starts")),
    )
    changes = (
        build_curated_trips(spark, tables_dir)
        .where("end_time IS NOT NULL")
        .select(F.explode(moments).alias("m"))
        .groupBy("m.at")
        .agg(F.sum("m.change").alias("change"), F.sum("m.starts").alias("starts"))
        .withColumn("hour", hour_start("at"))
    )
    running = F.sum("change").over(Window.partitionBy("hour").orderBy("at"))
    hours = (
        changes.withColumn("trips", running)
        .groupBy("hour")
        .agg(F.sum("change").alias("change"), F.sum("starts").alias("starts"), F.min(F.struct((-F.col("trips")).alias("below"), "at")).alias("peak"))
        .select("hour", "change", "starts", (-F.col("peak.below")).alias("trips"), "peak.at")
    )
    # One row per calendar hour, so a single ordered window is small at any number of trips.
    before = F.sum("change").over(Window.orderBy("hour")) - F.col("change")
    best = F.min(F.struct((-(F.col("trips") + F.col("before"))).alias("below"), "at")).alias("best")
    return (
        hours.withColumn("before", before)
        .groupBy(F.to_date("hour").alias("date"))
        .agg(F.sum("starts").alias("starts"), best)
        .where("starts > 0")
        .select("date", (-F.col("best.below")).cast("bigint").alias("peak_trips"), F.col("best.at").alias("peak_at"))
    )


def rider_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For riders grouped by the month of their first trip, how many ride in each month from then on."""
    rentals = read_table(spark, tables_dir, "rentals").where("rider_id IS NOT NULL").select("trip_id", "rider_id").distinct()
    months = read_trips(spark, tables_dir).where("start_time IS NOT NULL").select("trip_id", month_start().alias("month_id")).distinct()
    active = rentals.join(months, "trip_id").groupBy("rider_id").agg(F.collect_set("month_id").alias("months"))
    counts = (
        active.select(F.array_min("months").alias("cohort_month"), F.explode("months").alias("month_id"))
        .groupBy("cohort_month", "month_id")
        .agg(F.count(F.lit(1)).alias("riders"))
    )
    # The whole cohort rides in its first month, so that month's count is the largest.
    cohort = F.max("riders").over(Window.partitionBy("cohort_month"))
    return counts.withColumn("cohort_riders", cohort).withColumn("retention", F.col("riders") / F.col("cohort_riders"))


RIDER_RETENTION_SQL = """
WITH a AS (SELECT DISTINCT rider_id, CAST(date_trunc('month', start_time) AS DATE) AS month_id
           FROM rentals JOIN trips USING (trip_id) WHERE rider_id IS NOT NULL AND start_time IS NOT NULL),
c AS (SELECT rider_id, min(month_id) AS cohort_month FROM a GROUP BY 1),
n AS (SELECT cohort_month, count(*) AS cohort_riders FROM c GROUP BY 1)
SELECT cohort_month, month_id, count(*) AS riders, cohort_riders, count(*) / cohort_riders AS retention
FROM a JOIN c USING (rider_id) JOIN n USING (cohort_month) GROUP BY 1, 2, 4
"""
