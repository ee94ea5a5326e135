"""Per-day slicing of trip rows: the day filter and the per-day row cap.

The cap keeps each day's earliest rows by ``start_time``, then ``trip_id`` with NULL
first.  With ``row_number() <= n`` over a window per day, Spark plans a
``WindowGroupLimit`` before the shuffle (for ``n`` up to
``spark.sql.optimizer.windowGroupLimitThreshold``), so even a day holding a third
of all rows sends only ``n`` rows per task across the network.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridelake.functions.columns import hour_text, trip_date
from ridelake.operators.joins import join_bounded
from ridelake.schema import SOURCE_COLUMNS, TRIP_COLUMNS, conform_to_source


def cap_order() -> list[Column]:
    """The order a capped day keeps rows in: earliest start, then trip id with NULL first."""
    return [F.asc("start_time"), F.asc_nulls_first("trip_id")]


def day_bounds(day: str | dt.date) -> tuple[Column, Column]:
    """The half-open ``[day, day + 1)`` range on ``start_time`` as two literals."""
    lo = F.lit(str(day)).cast("date")
    return lo.cast("timestamp_ntz"), F.date_add(lo, 1).cast("timestamp_ntz")


def days_filter(days: list[str] | list[dt.date]) -> Column:
    """Rows starting on any of ``days``.

    The days' overall span becomes a range on ``start_time`` that the Parquet
    reader pushes down; with several days an ``IN`` over the derived date then
    keeps exactly those days.
    """
    ordered = sorted(str(d) for d in days)
    lo, _ = day_bounds(ordered[0])
    _, hi = day_bounds(ordered[-1])
    span = (F.col("start_time") >= lo) & (F.col("start_time") < hi)
    if len(ordered) == 1:
        return span
    return span & trip_date().isin([F.lit(d).cast("date") for d in ordered])


def derive_partition_columns(df: DataFrame) -> DataFrame:
    """Every row conformed to the ten declared columns, with ``date`` and two-digit ``hour`` appended.

    Rows without ``start_time`` are kept, with NULL partition values; loads drop
    them (``with_partition_columns``).
    """
    return conform_to_source(df).select(*SOURCE_COLUMNS, trip_date().alias("date"), hour_text().alias("hour"))


def with_partition_columns(df: DataFrame) -> DataFrame:
    """Conform to the ten declared columns, drop rows without ``start_time`` and append ``date`` and ``hour``."""
    src = conform_to_source(df).where(F.col("start_time").isNotNull())
    return src.select(*SOURCE_COLUMNS, trip_date().alias("date"), hour_text().alias("hour"))


# Caps up to this many rows rely on Spark's WindowGroupLimit
# (spark.sql.optimizer.windowGroupLimitThreshold); larger caps are applied in two salted phases.
WINDOW_LIMIT_THRESHOLD = 1000
# Buckets one day is spread over in the first phase of a large cap.
CAP_SALT_BUCKETS = 64


def cap_per_day(
    df: DataFrame, n: int | None, salted_above: int = WINDOW_LIMIT_THRESHOLD, salt_buckets: int = CAP_SALT_BUCKETS
) -> DataFrame:
    """Keep each day's ``n`` earliest rows (all rows when ``n`` is None).

    ``df`` must carry ``date``.  Days with ``n`` rows or fewer keep every row,
    repeats included.  Caps above ``salted_above`` run in two phases: each day is
    spread over ``salt_buckets`` buckets that keep their own ``n`` earliest rows,
    then the day keeps the ``n`` earliest of those, so no task ever sorts more than
    ``n * salt_buckets`` rows of one day, however large the day is.
    """
    if n is None:
        return df
    if n <= 0:
        raise ValueError("the row cap must be a positive integer")
    if n > salted_above:
        salt = F.pmod(F.xxhash64(*df.columns), F.lit(salt_buckets))
        w1 = Window.partitionBy("date", "_salt").orderBy(*cap_order())
        df = (
            df.withColumn("_salt", salt)
            .withColumn("_rn", F.row_number().over(w1))
            .where(F.col("_rn") <= n)
            .drop("_rn", "_salt")
        )
    w = Window.partitionBy("date").orderBy(*cap_order())
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= n).drop("_rn")


def cap_days(df: DataFrame, caps: DataFrame, salt_buckets: int = CAP_SALT_BUCKETS) -> DataFrame:
    """Keep each day's earliest rows, as many as ``caps (date, cap)`` allows; other days are left out.

    ``df`` must carry ``date`` and is read twice, however many caps there are.  The first
    pass counts rows per minute and finds the minute in which each day reaches its cap; the
    second keeps the rows up to there.  Only rows of that minute are ranked, first in
    ``salt_buckets`` parts, so that no task sorts a crowded minute alone.
    """
    minute = F.hour("start_time") * 60 + F.minute("start_time")
    counts = join_bounded(df.groupBy("date", minute.alias("minute")).agg(F.count(F.lit(1)).alias("n")), caps, "date")
    before = F.sum("n").over(Window.partitionBy("date").orderBy("minute")) - F.col("n")
    reached = counts.withColumn("before", before).where("before < cap AND before + n >= cap")
    cuts = caps.select("date").join(reached.select("date", F.col("minute").alias("_cut"), (F.col("cap") - F.col("before")).alias("_more")), "date", "left")
    kept = join_bounded(df, cuts.checkpoint(), "date").where(F.col("_cut").isNull() | (minute <= F.col("_cut"))).checkpoint()
    last = F.col("_cut").isNotNull() & (minute == F.col("_cut"))
    crowded = kept.where(last).withColumn("_salt", F.pmod(F.xxhash64(*df.columns), F.lit(salt_buckets)))
    for group in (["date", "_salt"], ["date"]):
        place = F.row_number().over(Window.partitionBy(*group).orderBy(*cap_order()))
        crowded = crowded.withColumn("_place", place).where(F.col("_place") <= F.col("_more"))
    return kept.where(~last).unionByName(crowded.drop("_salt", "_place")).select(*df.columns)


def capped_day_slices(trips: DataFrame, n: int = 1000) -> DataFrame:
    """Every day of ``trips`` capped at its ``n`` earliest rows, with ``date`` and ``hour``."""
    return cap_per_day(with_partition_columns(trips), n).select(*TRIP_COLUMNS)


CAPPED_DAY_SLICES_SQL = """
WITH t AS (SELECT *, CAST(start_time AS DATE) AS date,
                  lpad(CAST(hour(start_time) AS VARCHAR), 2, '0') AS hour
           FROM trips WHERE start_time IS NOT NULL)
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY date ORDER BY start_time, trip_id NULLS FIRST) AS rn FROM t)
WHERE rn <= 1000
"""
