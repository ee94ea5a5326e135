"""Curated trips: one clean row per trip, and the rows that cannot be used with the reason.

Sources repeat trips, spell station ids and pass types in many ways and hold rows
without an id or a start.  Analyses of single trips read the curated table instead.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridelake.functions.columns import station_number
from ridelake.operators.joins import join_bounded
from ridelake.schema import SOURCE_COLUMNS
from ridelake.sources.tables import read_table, read_trips
from ridelake.sources.workspace import new_folder

CURATED_COLUMNS = [
    "trip_id", "pass_type", "bikeid", "start_time", "start_station_id", "end_time", "end_station_id", "duration_minutes",
]


def trimmed(col: str) -> Column:
    """The text without Unicode white space at both ends."""
    return F.regexp_replace(F.col(col), r"(?U)^\s+|\s+\z", "")


def quarantine_reason() -> Column:
    """Why a source row cannot be used: ``no_id``, ``no_start`` or ``ends_before_start``; NULL for usable rows."""
    return (
        F.when(F.col("trip_id").isNull() | (trimmed("trip_id") == ""), "no_id")
        .when(F.col("start_time").isNull(), "no_start")
        .when(F.col("end_time") < F.col("start_time"), "ends_before_start")
    )


@F.pandas_udf(T.StringType())
def compatibility_form(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    """Unicode form NFKC, for which Spark has no function; each distinct text of a batch is handled once."""
    for texts in batches:
        codes, distinct = pd.factorize(texts)
        forms = pd.Series(distinct, dtype="object").str.normalize("NFKC")
        yield pd.Series(codes).map(forms)


def station_by_name(stations: DataFrame) -> DataFrame:
    """Each folded name or alternate name that belongs to one station only, with that station's id."""
    names = stations.select("station_id", F.explode(F.array("name", "alternate_name")).alias("name"))
    return (
        names.where("name IS NOT NULL")
        .groupBy(F.lower(trimmed("name")).alias("station_name"))
        .agg(F.min("station_id").alias("named_id"), F.max("station_id").alias("_last"))
        .where("named_id = _last")
        .drop("_last")
    )


def _with_named_station(trips: DataFrame, names: DataFrame, id_column: str, name_column: str) -> DataFrame:
    """Fill missing ids of ``id_column`` from the station's name."""
    wanted = F.when(F.col(id_column).isNull(), F.lower(trimmed(name_column)))
    found = join_bounded(trips.withColumn("station_name", wanted), names, "station_name", "left")
    return found.withColumn(id_column, F.coalesce(id_column, "named_id")).drop("station_name", "named_id")


def curated_trips(trips: DataFrame, stations: DataFrame) -> DataFrame:
    """One row per trimmed trip id: the usable row with the latest end, then the longest duration.

    Remaining ties go to the largest other values in column order.  A missing or unreadable
    station id is taken from the station's name where only one station has that name.
    """
    others = [c for c in SOURCE_COLUMNS if c not in ("end_time", "duration_minutes")]
    best = F.max(F.struct("end_time", "duration_minutes", *others)).alias("best")
    chosen = trips.where(quarantine_reason().isNull()).groupBy(trimmed("trip_id").alias("id")).agg(best)
    rows = (
        chosen.select("id", "best.*")
        .withColumn("trip_id", F.col("id"))
        .withColumn("end_station_id", station_number(trimmed("end_station_id")))
        .withColumn("pass_type", F.lower(compatibility_form("subscriber_type")))
        .withColumn("pass_type", F.regexp_replace(trimmed("pass_type"), r"(?U)\s+", " "))
    )
    names = station_by_name(stations)
    for end in ("start", "end"):
        rows = _with_named_station(rows, names, f"{end}_station_id", f"{end}_station_name")
    return rows.select(*CURATED_COLUMNS)


def quarantined_trips(trips: DataFrame) -> DataFrame:
    """The unusable source rows, unchanged, with their reason."""
    return trips.select(*SOURCE_COLUMNS, quarantine_reason().alias("reason")).where("reason IS NOT NULL")


def build_curated_trips(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Write the tables ``curated`` and ``quarantine`` under ``root`` (by default a new folder, else one without them); return the curated trips."""
    root = root or new_folder(spark, "curated-trips")
    trips = read_trips(spark, tables_dir)
    quarantined_trips(trips).write.parquet(f"{root}/quarantine")
    curated_trips(trips, read_table(spark, tables_dir, "stations")).write.parquet(f"{root}/curated")
    return spark.read.parquet(f"{root}/curated")
