"""Structured Streaming jobs over the trip feed.

The feed arrives as Parquet files (``source`` is a folder or a glob of them).
Every job keeps its progress in a checkpoint folder, so stopping and restarting
it at any point resumes exactly where it stopped; sinks are either Spark's file
sink (exactly-once through its commit log) or ``foreachBatch`` writers that
replace the folder of their batch id, so a replayed batch overwrites rather than
duplicates.  ``trigger(availableNow=True)`` processes what has arrived and stops,
which suits scheduled runs; drop it for a continuously running job.

Redelivered messages (same ``feed_id``) are dropped by a streaming
de-duplication whose state holds one entry per ``feed_id``; for long-running
jobs use the RocksDB state store
(``spark.sql.streaming.stateStore.providerClass``).  Lateness is judged per
message from its own ``received_at`` and ``start_time``, so results do not depend
on the order files arrive in.

Aggregating jobs emit their changed rows each batch (update mode); the readers
here keep, per key, the row of the latest batch.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ridelake.functions.columns import hour_text, trip_date
from ridelake.operators.sessions import sessionize
from ridelake.plans.feed import latest_per_trip
from ridelake.schema import SOURCE_COLUMNS, SOURCE_SCHEMA, TRIP_SCHEMA

FEED_SCHEMA = T.StructType(
    [
        T.StructField("feed_id", T.LongType()),
        T.StructField("received_at", T.TimestampNTZType()),
        T.StructField("op", T.StringType()),
        *SOURCE_SCHEMA.fields,
    ]
)


def read_feed_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The feed as an unbounded stream of messages, redeliveries removed."""
    reader = spark.readStream.schema(FEED_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source).dropDuplicates(["feed_id"])


def _on_time(max_delay_days: int):
    delay = F.make_dt_interval(days=F.lit(max_delay_days))
    return F.col("received_at") <= F.col("start_time") + delay


def _upserts(msgs: DataFrame) -> DataFrame:
    return msgs.where((F.col("op") == "upsert") & F.col("start_time").isNotNull())


def run(query: StreamingQuery) -> None:
    """Wait for a started query to finish (an ``availableNow`` query stops by itself)."""
    query.awaitTermination()


def batch_folder_writer(out: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function writing each batch to ``<out>/batch=<id>``, replacing a replayed batch."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out}/batch={batch_id}")

    return write


def _start_updates(frame: DataFrame, out: str, checkpoint: str, available_now: bool) -> StreamingQuery:
    w = frame.writeStream.outputMode("update").foreachBatch(batch_folder_writer(out))
    w = w.option("checkpointLocation", checkpoint)
    if available_now:
        w = w.trigger(availableNow=True)
    return w.start()


def _start_appends(frame: DataFrame, out: str, checkpoint: str, available_now: bool) -> StreamingQuery:
    w = frame.writeStream.outputMode("append").foreachBatch(batch_folder_writer(out))
    w = w.option("checkpointLocation", checkpoint)
    if available_now:
        w = w.trigger(availableNow=True)
    return w.start()


def _with_batch(schema: T.StructType) -> T.StructType:
    return T.StructType(schema.fields + [T.StructField("batch", T.LongType())])


def _newest_snapshot(spark: SparkSession, out: str) -> tuple[str | None, int]:
    """The newest committed snapshot folder of an update log and the last batch it covers."""
    from ridelake.sources import fs

    best, upto = None, -1
    for path in fs.glob(spark, f"{out}/_snapshots/upto=*/_SUCCESS"):
        folder = path.rsplit("/", 1)[0]
        n = int(folder.rsplit("=", 1)[1])
        if n > upto:
            best, upto = folder, n
    return best, upto


def _log_rows(spark: SparkSession, out: str, schema: T.StructType) -> DataFrame:
    """Rows of an update log a reader needs: the newest snapshot plus the batches after it."""
    from ridelake.sources import fs

    snapshot, upto = _newest_snapshot(spark, out)
    newer = [p for p in fs.glob(spark, f"{out}/batch=*") if int(p.rstrip("/").rsplit("=", 1)[1]) > upto]
    parts = []
    if snapshot is not None:
        parts.append(spark.read.schema(_with_batch(schema)).parquet(snapshot))
    if newer:
        parts.append(spark.read.schema(_with_batch(schema)).option("basePath", out).parquet(*newer))
    if not parts:
        return spark.createDataFrame([], _with_batch(schema))
    rows = parts[0]
    for extra in parts[1:]:
        rows = rows.unionByName(extra)
    return rows


def _latest(rows: DataFrame, keys: list[str], schema: T.StructType) -> DataFrame:
    values = [f.name for f in schema.fields if f.name not in keys]
    best = F.max(F.struct("batch", *values)).alias("w")
    return rows.groupBy(*keys).agg(best).select(*keys, F.col("w.batch").alias("batch"), *[F.col(f"w.{v}").alias(v) for v in values])


def latest_updates(spark: SparkSession, out: str, keys: list[str], schema: T.StructType) -> DataFrame:
    """Per key, the row emitted by the latest batch of an update-mode job.

    Reads the newest snapshot (see ``snapshot_updates``) and only the batch
    folders written after it, so the cost of reading stays bounded however long
    the job has run.
    """
    return _latest(_log_rows(spark, out, schema), keys, schema).drop("batch")


def snapshot_updates(spark: SparkSession, out: str, keys: list[str], schema: T.StructType) -> str | None:
    """Fold an update log into ``<out>/_snapshots/upto=<last batch>`` and return that folder.

    The snapshot holds each key's latest row with the batch it came from;
    readers switch to it once its commit marker exists.  Batch folders are left
    in place; a retention job may remove those at or below the snapshot's batch.
    """
    rows = _log_rows(spark, out, schema)
    last = rows.agg(F.max("batch")).first()[0]
    if last is None:
        return None
    folder = f"{out}/_snapshots/upto={last}"
    _latest(rows, keys, schema).write.mode("overwrite").parquet(folder)
    return folder


# --- lake ingestion -----------------------------------------------------------


def start_ingest_to_lake(
    spark: SparkSession, source: str, lake_root: str, checkpoint: str, available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Append each new upsert (with a start time) to the lake, partitioned by date and two-digit hour.

    A batch adds one file to each hour that it has trips of.
    """
    rows = _upserts(read_feed_stream(spark, source, max_files_per_trigger)).select(
        *SOURCE_COLUMNS, trip_date().alias("date"), hour_text().alias("hour")
    ).repartition("date", "hour")
    w = (
        rows.writeStream.format("parquet")
        .partitionBy("date", "hour")
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    if available_now:
        w = w.trigger(availableNow=True)
    return w.start(lake_root)


def read_ingested_lake(spark: SparkSession, lake_root: str) -> DataFrame:
    """The streamed lake through the declared schema; the sink's commit log decides which files count."""
    return spark.read.schema(TRIP_SCHEMA).parquet(lake_root)


# --- current trips ------------------------------------------------------------


def start_upsert_current_trips(
    spark: SparkSession, source: str, state_root: str, checkpoint: str, available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Record, per batch, each trip's winning message of that batch; ``current_trips`` resolves them."""
    msgs = read_feed_stream(spark, source, max_files_per_trigger)

    def write(batch: DataFrame, batch_id: int) -> None:
        latest_per_trip(batch).write.mode("overwrite").parquet(f"{state_root}/changes/batch={batch_id}")

    w = msgs.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    if available_now:
        w = w.trigger(availableNow=True)
    return w.start()


def current_trips(spark: SparkSession, state_root: str) -> DataFrame:
    """One row per trip whose latest message (by ``received_at``, then ``feed_id``) is an upsert.

    Reads the newest snapshot of the change log and only the batches after it.
    """
    changes = _log_rows(spark, f"{state_root}/changes", FEED_SCHEMA).drop("batch")
    winners = latest_per_trip(changes)
    return winners.where(F.col("op") == "upsert").select(*SOURCE_COLUMNS)


def snapshot_current_trips(spark: SparkSession, state_root: str) -> str | None:
    """Fold the change log into one snapshot of each trip's winning message; returns its folder.

    Choosing the latest message per trip can be applied again to its own output,
    so readers combining the snapshot with later batches get the same answer.
    """
    changes = _log_rows(spark, f"{state_root}/changes", FEED_SCHEMA)
    last = changes.agg(F.max("batch")).first()[0]
    if last is None:
        return None
    folder = f"{state_root}/changes/_snapshots/upto={last}"
    winners = latest_per_trip(changes.drop("batch")).withColumn("batch", F.lit(last).cast("bigint"))
    winners.write.mode("overwrite").parquet(folder)
    return folder


# --- aggregates ---------------------------------------------------------------------


DAILY_TRIPS_SCHEMA = T.StructType([T.StructField("date", T.DateType()), T.StructField("trips", T.LongType())])


def start_daily_trip_count(
    spark: SparkSession, source: str, out: str, checkpoint: str, max_delay_days: int = 2,
    available_now: bool = True, max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Distinct trip ids per start date among on-time upserts (received within the allowed delay)."""
    msgs = _upserts(read_feed_stream(spark, source, max_files_per_trigger))
    counted = (
        msgs.where(F.col("trip_id").isNotNull() & _on_time(max_delay_days))
        .select(trip_date().alias("date"), "trip_id")
        .dropDuplicates(["date", "trip_id"])
        .groupBy("date")
        .agg(F.count(F.lit(1)).alias("trips"))
    )
    return _start_updates(counted, out, checkpoint, available_now)


HOURLY_WINDOWS_SCHEMA = T.StructType(
    [
        T.StructField("window_start", T.TimestampNTZType()),
        T.StructField("window_end", T.TimestampNTZType()),
        T.StructField("messages", T.LongType()),
    ]
)


def start_hourly_windows(
    spark: SparkSession, source: str, out: str, checkpoint: str, max_delay_days: int = 1,
    available_now: bool = True, max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Tumbling one-hour windows on ``start_time`` counting on-time upserts."""
    msgs = _upserts(read_feed_stream(spark, source, max_files_per_trigger)).where(_on_time(max_delay_days))
    counted = msgs.groupBy(F.window("start_time", "1 hour").alias("w")).agg(F.count(F.lit(1)).alias("messages"))
    return _start_updates(
        counted.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "messages"),
        out,
        checkpoint,
        available_now,
    )


SLIDING_SCHEMA = T.StructType(
    [
        T.StructField("start_station_id", T.LongType()),
        T.StructField("window_start", T.TimestampNTZType()),
        T.StructField("window_end", T.TimestampNTZType()),
        T.StructField("departures", T.LongType()),
    ]
)


def start_station_sliding_counts(
    spark: SparkSession, source: str, out: str, checkpoint: str, max_delay_days: int = 1,
    available_now: bool = True, max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Departures per start station in 60-minute windows starting every 15 minutes."""
    msgs = _upserts(read_feed_stream(spark, source, max_files_per_trigger)).where(
        F.col("start_station_id").isNotNull() & _on_time(max_delay_days)
    )
    counted = msgs.groupBy("start_station_id", F.window("start_time", "60 minutes", "15 minutes").alias("w")).agg(
        F.count(F.lit(1)).alias("departures")
    )
    return _start_updates(
        counted.select(
            "start_station_id",
            F.col("w.start").alias("window_start"),
            F.col("w.end").alias("window_end"),
            "departures",
        ),
        out,
        checkpoint,
        available_now,
    )


LATE_REPORT_SCHEMA = T.StructType(
    [
        T.StructField("date", T.DateType()),
        T.StructField("messages", T.LongType()),
        T.StructField("late", T.LongType()),
        T.StructField("max_delay_minutes", T.LongType()),
    ]
)


def start_late_arrival_report(
    spark: SparkSession, source: str, out: str, checkpoint: str, late_after_days: int = 1,
    available_now: bool = True, max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Per arrival date: messages, those more than the allowed delay after their start, and the worst delay."""
    msgs = read_feed_stream(spark, source, max_files_per_trigger)
    late = F.col("start_time").isNotNull() & ~_on_time(late_after_days)
    report = msgs.groupBy(F.to_date("received_at").alias("date")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(late).alias("late"),
        F.max(F.timestamp_diff("MINUTE", "start_time", "received_at")).cast("bigint").alias("max_delay_minutes"),
    )
    return _start_updates(report, out, checkpoint, available_now)


# --- bike sessions ------------------------------------------------------------


def start_bike_event_log(
    spark: SparkSession, source: str, out: str, checkpoint: str, available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Append each upsert's (bike, start time) to an event log that ``bike_sessions`` reads."""
    msgs = _upserts(read_feed_stream(spark, source, max_files_per_trigger)).where(F.col("bikeid").isNotNull())
    return _start_appends(msgs.select("feed_id", "bikeid", "start_time"), out, checkpoint, available_now)


def bike_sessions(spark: SparkSession, out: str, gap_minutes: int = 30) -> DataFrame:
    """Usage sessions per bike from the event log: a new session after ``gap_minutes`` or more idle."""
    events = spark.read.parquet(out).select("bikeid", "start_time")
    s = sessionize(events, "bikeid", "start_time", gap_minutes)
    return s.select(
        "bikeid",
        "session_start",
        (F.col("last_event") + F.make_dt_interval(mins=F.lit(gap_minutes))).alias("session_end"),
        F.col("events").alias("trips"),
    )


# --- runs over a folder of tables ---------------------------------------------------


def feed_source(tables_dir: str) -> str:
    """The feed table of a folder of tables as a stream source.

    The streaming file source takes a folder or a glob, not a single file; the
    one-character class makes the table's file name a glob matching only itself.
    """
    return f"{tables_dir.rstrip('/')}/trip_feed.parque[t]"


def _folders(spark: SparkSession, label: str) -> tuple[str, str]:
    from ridelake.sources.workspace import new_folder

    base = new_folder(spark, label)
    return f"{base}/out", f"{base}/checkpoint"


def run_stream_ingest_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    out, cp = _folders(spark, "stream-lake")
    run(start_ingest_to_lake(spark, feed_source(tables_dir), out, cp))
    return read_ingested_lake(spark, out)


def run_stream_upsert_current_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    out, cp = _folders(spark, "stream-current")
    run(start_upsert_current_trips(spark, feed_source(tables_dir), out, cp))
    return current_trips(spark, out)


def run_stream_daily_trip_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    out, cp = _folders(spark, "stream-daily")
    run(start_daily_trip_count(spark, feed_source(tables_dir), out, cp))
    return latest_updates(spark, out, ["date"], DAILY_TRIPS_SCHEMA)


def run_stream_hourly_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    out, cp = _folders(spark, "stream-hourly")
    run(start_hourly_windows(spark, feed_source(tables_dir), out, cp))
    return latest_updates(spark, out, ["window_start", "window_end"], HOURLY_WINDOWS_SCHEMA)


def run_stream_station_sliding_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    out, cp = _folders(spark, "stream-sliding")
    run(start_station_sliding_counts(spark, feed_source(tables_dir), out, cp))
    return latest_updates(spark, out, ["start_station_id", "window_start", "window_end"], SLIDING_SCHEMA)


def run_stream_late_arrival_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    out, cp = _folders(spark, "stream-late")
    run(start_late_arrival_report(spark, feed_source(tables_dir), out, cp))
    return latest_updates(spark, out, ["date"], LATE_REPORT_SCHEMA)


def run_stream_bike_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    out, cp = _folders(spark, "stream-bikes")
    run(start_bike_event_log(spark, feed_source(tables_dir), out, cp))
    return bike_sessions(spark, out)


# DuckDB statements of each stream's final state, over a view named trip_feed.
_MESSAGES_SQL = "WITH m AS (SELECT DISTINCT ON (feed_id) * FROM trip_feed)"

STREAM_INGEST_FEED_SQL = (
    _MESSAGES_SQL
    + """
SELECT trip_id, subscriber_type, bikeid, start_time, start_station_id, start_station_name, end_time,
       end_station_id, end_station_name, duration_minutes, CAST(start_time AS DATE) AS date,
       lpad(CAST(hour(start_time) AS VARCHAR), 2, '0') AS hour
FROM m WHERE op = 'upsert' AND start_time IS NOT NULL
"""
)

STREAM_UPSERT_CURRENT_TRIPS_SQL = (
    _MESSAGES_SQL
    + """
, w AS (SELECT * FROM m QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY received_at DESC, feed_id DESC) = 1)
SELECT trip_id, subscriber_type, bikeid, start_time, start_station_id, start_station_name, end_time,
       end_station_id, end_station_name, duration_minutes
FROM w WHERE op = 'upsert'
"""
)

STREAM_DAILY_TRIP_COUNT_SQL = (
    _MESSAGES_SQL
    + """
SELECT CAST(start_time AS DATE) AS date, count(DISTINCT trip_id) AS trips FROM m
WHERE op = 'upsert' AND start_time IS NOT NULL AND trip_id IS NOT NULL
  AND received_at <= start_time + INTERVAL 2 DAY
GROUP BY 1
"""
)

STREAM_HOURLY_WINDOWS_SQL = (
    _MESSAGES_SQL
    + """
SELECT date_trunc('hour', start_time) AS window_start, date_trunc('hour', start_time) + INTERVAL 1 HOUR AS window_end,
       count(*) AS messages
FROM m WHERE op = 'upsert' AND start_time IS NOT NULL AND received_at <= start_time + INTERVAL 1 DAY
GROUP BY 1, 2
"""
)

STREAM_STATION_SLIDING_COUNTS_SQL = (
    _MESSAGES_SQL
    + """
, q AS (SELECT start_station_id,
               time_bucket(INTERVAL 15 MINUTE, start_time) AS b
        FROM m WHERE op = 'upsert' AND start_time IS NOT NULL AND start_station_id IS NOT NULL
          AND received_at <= start_time + INTERVAL 1 DAY),
w AS (SELECT start_station_id, b - INTERVAL (15 * k) MINUTE AS window_start
      FROM q, range(0, 4) AS r(k))
SELECT start_station_id, window_start, window_start + INTERVAL 60 MINUTE AS window_end, count(*) AS departures
FROM w GROUP BY 1, 2, 3
"""
)

STREAM_LATE_ARRIVAL_REPORT_SQL = (
    _MESSAGES_SQL
    + """
SELECT CAST(received_at AS DATE) AS date, count(*) AS messages,
       count(*) FILTER (WHERE start_time IS NOT NULL AND received_at > start_time + INTERVAL 1 DAY) AS late,
       CAST(max(trunc((epoch_us(received_at) - epoch_us(start_time)) / 60000000.0)) AS BIGINT) AS max_delay_minutes
FROM m GROUP BY 1
"""
)

STREAM_BIKE_SESSIONS_SQL = (
    _MESSAGES_SQL
    + """
, e AS (SELECT bikeid, start_time FROM m WHERE op = 'upsert' AND start_time IS NOT NULL AND bikeid IS NOT NULL),
f AS (SELECT *, CASE WHEN lag(start_time) OVER (PARTITION BY bikeid ORDER BY start_time) IS NULL
                       OR start_time >= lag(start_time) OVER (PARTITION BY bikeid ORDER BY start_time)
                                         + INTERVAL 30 MINUTE
                     THEN 1 ELSE 0 END AS new_session FROM e),
g AS (SELECT *, sum(new_session) OVER (PARTITION BY bikeid ORDER BY start_time
                                       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM f)
SELECT bikeid, min(start_time) AS session_start, max(start_time) + INTERVAL 30 MINUTE AS session_end,
       count(*) AS trips
FROM g GROUP BY bikeid, sid
"""
)
