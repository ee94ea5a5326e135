"""The trip lake: Parquet files under ``<root>/date=YYYY-MM-DD/hour=HH/``.

Reading goes through the declared twelve-column schema, so ``hour`` stays the
two-digit text of its directory name (partition inference would turn ``07`` into
the number 7), undeclared columns stay hidden and missing ones read as NULL.  Only
``*.parquet`` files are read; names starting with ``.`` or ``_`` are never data.

Writing replaces whole days.  ``replace_days`` writes every day that keeps all its
hours in one dynamic-partition-overwrite job, and rewrites each day that lost an
hour with a plain overwrite of its ``date=`` directory, so no stale hour survives.
Every write is a Spark job under the file commit protocol: a lost executor's tasks
are retried and only committed files become visible.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.schema import PARTITION_COLUMNS, TRIP_COLUMNS, TRIP_SCHEMA
from ridelake.sources import fs


def _read_glob(spark: SparkSession, root: str, day_glob: str) -> DataFrame:
    with fs.shared_listing(spark):
        return (
            spark.read.schema(TRIP_SCHEMA)
            .option("basePath", root)
            .parquet(f"{root}/date={day_glob}/hour=*/*.parquet")
        )


def read_lake(spark: SparkSession, root: str) -> DataFrame:
    """All lake rows through the declared schema (``date`` as a date, ``hour`` as text).

    Only ``date=*/hour=*/*.parquet`` is read, so notes, checksums or folders
    elsewhere under the root neither disturb partition discovery nor get read.
    """
    return _read_glob(spark, root, "*")


def read_lake_or_empty(spark: SparkSession, root: str) -> DataFrame:
    """``read_lake``, or an empty frame of the declared schema when the lake has no partition yet."""
    if fs.glob(spark, f"{root}/date=*/hour=*"):
        return read_lake(spark, root)
    return spark.createDataFrame([], TRIP_SCHEMA)


def read_lake_days(spark: SparkSession, root: str, days: Iterable[str | dt.date]) -> DataFrame:
    """Lake rows of the given days; only those days' directories are listed."""
    days = sorted({str(d) for d in days})
    parts = []
    for i in range(0, len(days), 200):
        day_glob = "{" + ",".join(days[i : i + 200]) + "}"
        if fs.glob(spark, f"{root}/date={day_glob}/hour=*/*.parquet"):
            parts.append(_read_glob(spark, root, day_glob))
    if not parts:
        return spark.createDataFrame([], TRIP_SCHEMA)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def existing_hours(spark: SparkSession, root: str, days: Iterable[dt.date]) -> dict[dt.date, set[str]]:
    """The hour directories the lake has for each of ``days``."""
    days = sorted(set(days))
    found: dict[dt.date, set[str]] = {}
    # Globs are issued in groups so one pattern never grows with the number of days.
    for i in range(0, len(days), 200):
        group = ",".join(str(d) for d in days[i : i + 200])
        for path in fs.glob(spark, f"{root}/date={{{group}}}/hour=*"):
            date_part, hour_part = path.rstrip("/").split("/")[-2:]
            found.setdefault(dt.date.fromisoformat(date_part[5:]), set()).add(hour_part[5:])
    return found


# Shuffle partitions that the folders of one write are dealt over.
MOST_PARTS = 8192


def gather_folders(rows: DataFrame, by: Iterable[str] = PARTITION_COLUMNS, folders: int = MOST_PARTS) -> DataFrame:
    """Bring the rows of each of about ``folders`` folders, named by the columns ``by``, together for writing.

    With about one shuffle partition per folder, Spark joins small folders in a task and
    splits only a folder that is large itself.  With fewer, each part of a split partition
    would write a file to every folder in it, so files would multiply with the rows.
    """
    return rows.hint("rebalance", max(1, min(folders, MOST_PARTS)), *by)


def _write_days_dynamic(rows: DataFrame, root: str, hours: int) -> None:
    (
        gather_folders(rows.select(*TRIP_COLUMNS), folders=hours)
        .write.partitionBy(*PARTITION_COLUMNS)
        .mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .parquet(root)
    )


def _overwrite_day(rows: DataFrame, root: str, day: dt.date) -> None:
    (
        rows.where(F.col("date") == F.lit(str(day)).cast("date"))
        .select(*TRIP_COLUMNS)
        .drop("date")
        .transform(gather_folders, ["hour"], 24)
        .write.partitionBy("hour")
        .mode("overwrite")
        .parquet(f"{root}/date={day}")
    )


def replace_days(
    spark: SparkSession,
    rows: DataFrame,
    root: str,
    clear_days: Iterable[dt.date] = (),
) -> list[dt.date]:
    """Make the lake hold exactly ``rows`` for every day present in ``rows``.

    ``rows`` has the twelve declared columns.  Days not present in ``rows`` are left
    alone, except those listed in ``clear_days``, which end up empty.  Returns the
    days written, in order.

    The hours each day will have are read first (a scan of the partition columns
    only, one row per day back to the driver); days whose lake directory holds an
    hour the new rows lack are rewritten whole, all other days go out in a single
    dynamic-overwrite job.
    """
    per_day = rows.groupBy("date").agg(F.collect_set("hour").alias("hours")).collect()
    new = {r["date"]: set(r["hours"]) for r in per_day}
    clear = {d for d in clear_days if d not in new}
    if not new and not clear:
        return []
    have = existing_hours(spark, root, list(new) + list(clear))
    whole = sorted(d for d in new if have.get(d, set()) - new[d])
    dynamic = sorted(d for d in new if d not in set(whole))
    if dynamic:
        part = rows if not whole else rows.where(~F.col("date").isin([F.lit(str(d)).cast("date") for d in whole]))
        _write_days_dynamic(part, root, sum(len(new[d]) for d in dynamic))
    for day in whole + sorted(d for d in clear if d in have):
        _overwrite_day(rows, root, day)
    return sorted(new)


def write_lake(rows: DataFrame, root: str) -> None:
    """Write ``rows`` (the twelve declared columns) as the whole lake at ``root``, replacing what was there."""
    (
        gather_folders(rows.select(*TRIP_COLUMNS))
        .write.partitionBy(*PARTITION_COLUMNS)
        .mode("overwrite")
        .parquet(root)
    )


def scan_detecting_schema(spark: SparkSession, root: str) -> DataFrame:
    """The lake read with its schema detected from the files (merged across them).

    Partition values come from the directory names; ``date`` is read as a date
    and ``hour`` is restored to its two-digit text, whatever type detection gave it.
    """
    df = spark.read.option("mergeSchema", "true").option("basePath", root).parquet(f"{root}/date=*/hour=*/*.parquet")
    return df.withColumn("date", F.col("date").cast("date")).withColumn(
        "hour", F.lpad(F.col("hour").cast("string"), 2, "0")
    )
