"""Sessionization: grouping each key's events into runs separated by idle gaps.

A new session starts when an event comes ``gap`` or more after the previous event
of the same key; a session ends ``gap`` after its last event.  (Spark's
``session_window`` merges events exactly ``gap`` apart, so it is not used.)

The work runs in two window passes so that one very busy key never sorts all of
its events in one task:

1. events are numbered into local sessions within each (key, hour) bucket;
2. local sessions (at most a few per key and hour) are merged across bucket
   boundaries per key.

The second pass sees one row per local session rather than one per event.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridelake.functions.columns import hour_start


def sessionize(events: DataFrame, key: str, ts: str, gap_minutes: int) -> DataFrame:
    """Sessions of ``events`` per ``key``: ``session_start``, ``last_event`` and ``events`` count."""
    gap = F.make_dt_interval(mins=F.lit(gap_minutes))
    bucket = hour_start(ts).alias("_bucket")
    e = events.select(F.col(key), F.col(ts), bucket)
    w1 = Window.partitionBy(key, "_bucket").orderBy(ts)
    prev = F.lag(ts).over(w1)
    starts = e.withColumn("_new", (prev.isNull() | (F.col(ts) >= prev + gap)).cast("int"))
    numbered = starts.withColumn(
        "_sid", F.sum("_new").over(w1.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    local = numbered.groupBy(key, "_bucket", "_sid").agg(
        F.min(ts).alias("_start"), F.max(ts).alias("_last"), F.count(F.lit(1)).alias("_n")
    )
    w2 = Window.partitionBy(key).orderBy("_start")
    prev_last = F.lag("_last").over(w2)
    merged = local.withColumn("_new", (prev_last.isNull() | (F.col("_start") >= prev_last + gap)).cast("int"))
    grouped = merged.withColumn(
        "_gid", F.sum("_new").over(w2.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    return grouped.groupBy(key, "_gid").agg(
        F.min("_start").alias("session_start"),
        F.max("_last").alias("last_event"),
        F.sum("_n").cast("bigint").alias("events"),
    ).drop("_gid")
