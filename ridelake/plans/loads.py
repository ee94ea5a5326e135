"""Loading source trips into the lake: one day, a range of run dates, a replay of the run log.

All loads share one shape: filter the source to the target days (a range predicate
on ``start_time`` that reaches the Parquet scan), cap each day if asked, conform
to the declared schema, derive ``date`` and ``hour``, and replace those days in the
lake in one write (``ridelake.sources.lake.replace_days``).  Trip rows never pass
through the driver; only the list of days and their hours do.

Re-running any load with the same input gives the same lake: days are replaced,
never appended to.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridelake.functions.conf import DEFAULT_LAG_DAYS
from ridelake.operators.slicing import cap_days, cap_per_day, days_filter, with_partition_columns
from ridelake.plans import runlog
from ridelake.schema import TRIP_SCHEMA
from ridelake.sources import fs
from ridelake.sources.lake import read_lake_days, read_lake_or_empty, replace_days
from ridelake.sources.tables import read_table, read_trips
from ridelake.sources.workspace import held, new_folder


def _as_date(day: str | dt.date) -> dt.date:
    return day if isinstance(day, dt.date) else dt.date.fromisoformat(str(day))


def source_day_span(trips: DataFrame) -> tuple[dt.date | None, dt.date | None]:
    """First and last start date in a source (one aggregate row)."""
    r = trips.agg(F.min("start_time").alias("lo"), F.max("start_time").alias("hi")).first()
    if r["lo"] is None:
        return None, None
    return r["lo"].date(), r["hi"].date()


def slice_days(trips: DataFrame, first: dt.date, last: dt.date, cap: int | None = None) -> DataFrame:
    """Source rows starting on days ``first`` to ``last``, capped per day, with ``date`` and ``hour``.

    The range is stated on ``start_time`` so Parquet row groups outside it are skipped.
    """
    lo = F.lit(str(first)).cast("date").cast("timestamp_ntz")
    hi = F.date_add(F.lit(str(last)).cast("date"), 1).cast("timestamp_ntz")
    in_range = trips.where((F.col("start_time") >= lo) & (F.col("start_time") < hi))
    return cap_per_day(with_partition_columns(in_range), cap)


def ingest_day(
    spark: SparkSession, trips: DataFrame, day: str | dt.date, root: str, cap: int | None = None
) -> DataFrame:
    """Load day ``day`` of ``trips`` into the lake at ``root`` and return the lake's rows for it.

    The day's directory ends up holding exactly the day's source rows (its ``cap``
    earliest when a cap is given), whatever earlier runs left there.  A day with no
    source rows writes nothing and keeps its earlier content.
    """
    d = _as_date(day)
    replace_days(spark, slice_days(trips, d, d, cap), root)
    return read_lake_days(spark, root, [d])


def lagged_days(first_run: str | dt.date, last_run: str | dt.date, lag_days: int) -> tuple[dt.date, dt.date]:
    """The days loaded by run dates ``first_run`` to ``last_run``: each run date minus the lag."""
    lag = dt.timedelta(days=lag_days)
    return _as_date(first_run) - lag, _as_date(last_run) - lag


def lagged_incremental_load(
    spark: SparkSession,
    trips: DataFrame,
    first_run: str | dt.date,
    last_run: str | dt.date,
    root: str,
    lag_days: int = DEFAULT_LAG_DAYS,
    cap: int | None = None,
) -> DataFrame:
    """For each run date in the range, load the day ``lag_days`` earlier; return those days' lake rows.

    All target days go out in one write; the result equals loading each day on
    its own, in any order.
    """
    first, last = lagged_days(first_run, last_run, lag_days)
    replace_days(spark, slice_days(trips, first, last, cap), root)
    lake = read_lake_or_empty(spark, root)
    return lake.where(F.col("date").between(F.lit(str(first)).cast("date"), F.lit(str(last)).cast("date")))


def backfill_from_run_log(
    spark: SparkSession,
    trips: DataFrame,
    runs: DataFrame,
    root: str,
    lag_days: int = DEFAULT_LAG_DAYS,
) -> DataFrame:
    """Replay the run log: load every planned day with the cap of the run that day follows.

    Runs with invalid settings are quarantined under ``<root>/_rejected_runs``
    with their reason.  The source is read twice, however many caps the log holds.
    Returns the lake rows of all planned days.
    """
    resolved = runlog.resolve_load_runs(runs, lag_days)
    resolved.where(~F.col("valid")).write.mode("overwrite").parquet(f"{root}/_rejected_runs")
    plan = runlog.load_plan_latest_run(runs, lag_days).select("target_date", "row_limit").collect()
    if not plan:
        return spark.createDataFrame([], TRIP_SCHEMA)
    caps = spark.createDataFrame([(r["target_date"], int(r["row_limit"])) for r in plan], "date date, cap long")
    planned = trips.where(days_filter([r["target_date"] for r in plan]))
    rows = cap_days(with_partition_columns(planned), caps)
    replace_days(spark, rows, root)
    return read_lake_days(spark, root, [r["target_date"] for r in plan])


_PROGRESS_SCHEMA = T.StructType(
    [
        T.StructField("load_id", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("completed_at", T.TimestampNTZType()),
    ]
)


def progress_path(root: str) -> str:
    """Where a lake records which days each load finished; hidden from lake readers by its name."""
    return f"{root}/_load_progress"


def completed_days(spark: SparkSession, root: str, load_id: str) -> set[dt.date]:
    """Days recorded complete for ``load_id``."""
    path = progress_path(root)
    if not fs.exists(spark, path):
        return set()
    done = spark.read.schema(_PROGRESS_SCHEMA).parquet(path).where(F.col("load_id") == load_id)
    return {r["date"] for r in done.select("date").distinct().collect()}


def record_completed(spark: SparkSession, root: str, load_id: str, days: list[dt.date]) -> None:
    """Record ``days`` complete for ``load_id``; called only after their files are committed."""
    if not days:
        return
    now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    marks = spark.createDataFrame([(load_id, d, now) for d in days], _PROGRESS_SCHEMA)
    marks.coalesce(1).write.mode("append").parquet(progress_path(root))


def load_id_for(first: dt.date, last: dt.date, cap: int | None) -> str:
    """A stable name for a range load, so a restart finds the progress of the same load."""
    return f"days-{first}-{last}-cap-{cap if cap is not None else 'none'}"


def resumable_range_load(
    spark: SparkSession,
    trips: DataFrame,
    first_run: str | dt.date,
    last_run: str | dt.date,
    root: str,
    lag_days: int = DEFAULT_LAG_DAYS,
    cap: int | None = None,
    days_per_step: int = 31,
    load_id: str | None = None,
) -> DataFrame:
    """Load a range of lagged days in steps, recording each step's days once committed.

    A restart skips days recorded complete and redoes every other day of the
    range, replacing whatever partial files an interrupted step left.  Days with
    no source rows keep their earlier content, as in any other load.  ``load_id``
    names the load whose progress is continued; pass a new one to load a range again
    after its source was corrected.  Returns the lake rows of the whole range.
    """
    first, last = lagged_days(first_run, last_run, lag_days)
    load_id = load_id or load_id_for(first, last, cap)
    done = completed_days(spark, root, load_id)
    in_range = slice_days(trips, first, last, cap)
    todo = [first + dt.timedelta(days=i) for i in range((last - first).days + 1)]
    todo = [d for d in todo if d not in done]
    with_rows = {r["date"] for r in in_range.select("date").distinct().collect()} & set(todo)
    empty = [d for d in todo if d not in with_rows]
    record_completed(spark, root, load_id, empty)
    pending = sorted(with_rows)
    if pending:
        # In order of time, so that each step reads its own days and not the whole source again.
        ordered = cap_per_day(with_partition_columns(trips.where(days_filter(pending))), cap).repartitionByRange("start_time").sortWithinPartitions("start_time")
        with held(ordered, "pending-days") as rows:
            for i in range(0, len(pending), days_per_step):
                step = pending[i : i + days_per_step]
                replace_days(spark, rows.where(days_filter(step)), root)
                record_completed(spark, root, load_id, step)
    lake = read_lake_or_empty(spark, root)
    return lake.where(F.col("date").between(F.lit(str(first)).cast("date"), F.lit(str(last)).cast("date")))


# ---------------------------------------------------------------------------
# Runs over a folder of source tables, writing a new lake under the shared folder.
# ---------------------------------------------------------------------------


def run_ingest_day(spark: SparkSession, tables_dir: str, day: str | None = None, cap: int | None = None) -> DataFrame:
    """Ingest one day (by default the latest source day) into a new lake and return its rows."""
    trips = read_trips(spark, tables_dir)
    if day is None:
        day = source_day_span(trips)[1]
    return ingest_day(spark, trips, day, new_folder(spark, "lake"), cap)


INGEST_LATEST_DAY_SQL = """
WITH d AS (SELECT max(CAST(start_time AS DATE)) AS day FROM trips)
SELECT t.*, CAST(t.start_time AS DATE) AS date, lpad(CAST(hour(t.start_time) AS VARCHAR), 2, '0') AS hour
FROM trips t, d WHERE CAST(t.start_time AS DATE) = d.day
"""


ALL_DAYS_LOADED_SQL = """
SELECT *, CAST(start_time AS DATE) AS date, lpad(CAST(hour(start_time) AS VARCHAR), 2, '0') AS hour
FROM trips WHERE start_time IS NOT NULL
"""


def run_backfill_from_run_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replay the whole run log against the source into a new lake."""
    return backfill_from_run_log(
        spark, read_trips(spark, tables_dir), read_table(spark, tables_dir, "load_runs"), new_folder(spark, "lake")
    )


BACKFILL_FROM_RUN_LOG_SQL = (
    runlog._RESOLVED_RUNS_SQL
    + """,
plan AS (SELECT target_date, arg_max(row_limit, (started_at, run_id)) AS cap
         FROM s WHERE reason IS NULL GROUP BY 1),
tt AS (SELECT trips.*, CAST(start_time AS DATE) AS date,
             lpad(CAST(hour(start_time) AS VARCHAR), 2, '0') AS hour FROM trips
      WHERE start_time IS NOT NULL),
numbered AS (SELECT t.*, plan.cap,
             row_number() OVER (PARTITION BY t.date ORDER BY start_time, trip_id NULLS FIRST) AS rn
      FROM tt t JOIN plan ON t.date = plan.target_date)
SELECT * EXCLUDE (cap, rn) FROM numbered WHERE rn <= cap
"""
)



def run_partitioned_write(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every timed source row as a new lake in one overwrite job, and read it back."""
    from ridelake.sources.lake import read_lake, write_lake

    root = new_folder(spark, "lake")
    write_lake(with_partition_columns(read_trips(spark, tables_dir)), root)
    return read_lake(spark, root)
