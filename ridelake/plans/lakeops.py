"""Operating the lake: inventory, partition counts, misplaced rows, compaction,
reconciliation with the source, conformed batch loads and catalog registration.

All of them take the lake root as an argument.  Scans go through the declared
schema, listings through Spark's ``binaryFile`` source (which reads no content
when only ``path`` and ``length`` are selected), so the work is spread over the
executors and grows with the number of files, not with a driver loop.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.functions.columns import hour_text, trip_date
from ridelake.operators.slicing import with_partition_columns
from ridelake.plans import analyses
from ridelake.plans.loads import lagged_days, slice_days
from ridelake.schema import PARTITION_COLUMNS, TRIP_COLUMNS
from ridelake.sources import catalog
from ridelake.sources.lake import read_lake, read_lake_or_empty, replace_days
from ridelake.sources.validation import raise_on_blocking, validate_lake

_DIR_DATE = r"/date=([^/]*)/"
_DIR_HOUR = r"/hour=([^/]*)/"


def parquet_files(spark: SparkSession, root: str) -> DataFrame:
    """The lake's visible ``*.parquet`` files with their partition values and sizes (no content read)."""
    listing = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.parquet")
        .option("recursiveFileLookup", "true")
        .load(root)
        .select("path", "length")
    )
    date_text = F.regexp_extract("path", _DIR_DATE, 1)
    hour_text_ = F.regexp_extract("path", _DIR_HOUR, 1)
    return listing.select(
        "path",
        F.when(date_text != "", F.try_to_date(date_text, "yyyy-MM-dd")).alias("date"),
        F.when(F.col("path").rlike(_DIR_HOUR), hour_text_).alias("hour"),
        "length",
    )


def file_inventory(spark: SparkSession, root: str) -> DataFrame:
    """One row per Parquet data file: path, partition values, size and the rows it holds.

    Row counts come from a scan that selects only the file path, which Parquet
    answers from row-group metadata; files with no rows count 0.
    """
    counts = (
        read_lake(spark, root)
        .select(F.url_decode(F.replace("_metadata.file_path", F.lit("+"), F.lit("%2B"))).alias("path"))
        .groupBy("path")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    return (
        parquet_files(spark, root)
        .withColumn("path", F.url_decode(F.replace("path", F.lit("+"), F.lit("%2B"))))
        .join(counts, "path", "left")
        .select("path", "date", "hour", "length", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"))
    )


def partition_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows per (date, hour) directory through the declared schema; ``hour`` stays two-digit text."""
    return read_lake(spark, root).groupBy(*PARTITION_COLUMNS).agg(F.count(F.lit(1)).alias("rows"))


def misplaced_row_report(spark: SparkSession, root: str) -> DataFrame:
    """Directories holding rows whose start date or hour is another, or whose start is NULL."""
    wrong = (
        F.col("start_time").isNull()
        | (trip_date() != F.col("date"))
        | (hour_text() != F.col("hour"))
    )
    return (
        read_lake(spark, root)
        .groupBy(*PARTITION_COLUMNS)
        .agg(F.count_if(wrong).alias("misplaced_rows"), F.count(F.lit(1)).alias("rows"))
        .where(F.col("misplaced_rows") > 0)
    )


def compact(spark: SparkSession, root: str, max_files: int = 1) -> DataFrame:
    """Rewrite every partition holding more than ``max_files`` files into at most that many.

    Partitions already within the limit are not touched.  The rows of the others
    are selected by a semi-join on the partition columns (so only their files are
    read), checkpointed (a reliable copy that also separates the new files from the
    ones being replaced), spread over ``max_files`` hash buckets per partition and
    written back in one dynamic-partition-overwrite job.  Returns, per partition
    present before, its row count and file count afterwards.
    """
    if max_files < 1:
        raise ValueError("max_files must be at least 1")
    files_before = parquet_files(spark, root).where("date IS NOT NULL AND hour IS NOT NULL").groupBy("date", "hour").agg(F.count(F.lit(1)).alias("files"))
    partitions = files_before.select("date", "hour").checkpoint(eager=True)
    crowded = files_before.where(F.col("files") > max_files).select("date", "hour")
    rows = read_lake(spark, root).join(crowded, PARTITION_COLUMNS, "left_semi").checkpoint(eager=True)
    bucket = F.pmod(F.xxhash64(*TRIP_COLUMNS), F.lit(max_files))
    (
        rows.repartition(*[F.col(c) for c in PARTITION_COLUMNS], bucket)
        .write.partitionBy(*PARTITION_COLUMNS)
        .mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .parquet(root)
    )
    files = parquet_files(spark, root).groupBy("date", "hour").agg(F.count(F.lit(1)).alias("file_count"))
    return (
        partitions.join(partition_counts(spark, root), PARTITION_COLUMNS, "left")
        .join(files, PARTITION_COLUMNS, "left")
        .select(
            "date",
            "hour",
            F.coalesce("rows", F.lit(0)).cast("bigint").alias("row_count"),
            F.coalesce("file_count", F.lit(0)).cast("bigint").alias("file_count"),
        )
    )


def reconcile_with_source(spark: SparkSession, trips: DataFrame, root: str) -> DataFrame:
    """Per day in the source or the lake: source rows, lake rows and whether they agree.

    ``status`` is ``match``, ``missing`` (lake has none), ``short`` or ``extra``.
    Both sides are reduced to one row per day before the full outer join.
    """
    src = (
        trips.where(F.col("start_time").isNotNull())
        .groupBy(trip_date().alias("date"))
        .agg(F.count(F.lit(1)).alias("source_rows"))
    )
    lake = read_lake_or_empty(spark, root).groupBy("date").agg(F.count(F.lit(1)).alias("lake_rows"))
    both = src.join(lake, "date", "full").select(
        "date",
        F.coalesce("source_rows", F.lit(0)).cast("bigint").alias("source_rows"),
        F.coalesce("lake_rows", F.lit(0)).cast("bigint").alias("lake_rows"),
    )
    status = (
        F.when(F.col("source_rows") == F.col("lake_rows"), "match")
        .when(F.col("lake_rows") == 0, "missing")
        .when(F.col("lake_rows") < F.col("source_rows"), "short")
        .otherwise("extra")
    )
    return both.withColumn("status", status)


def load_conformed_batches(spark: SparkSession, batches: list[DataFrame], root: str) -> DataFrame:
    """Conform the source batches to the declared schema and load their days into the lake.

    Batches may share days: all of them arrive before a day is replaced.  A value that
    does not convert to its declared type fails the load, naming the column, before
    anything is written.  Returns the lake.
    """
    conformed = [with_partition_columns(batch).select(*TRIP_COLUMNS) for batch in batches]
    if conformed:
        replace_days(spark, reduce(DataFrame.unionByName, conformed), root)
    return read_lake_or_empty(spark, root)


def register_lake_table(
    spark: SparkSession, name: str, root: str, modified_after: dt.datetime | None = None
) -> DataFrame:
    """Validate the lake, create or update external table ``name`` over it, and return its summary.

    Blocking findings (unreadable files, type conflicts) raise before the catalog
    is touched; ``modified_after`` limits validation to files written since a
    previous registration.  The summary counts rows through the table and
    bytes of its Parquet files.
    """
    raise_on_blocking(validate_lake(spark, root, modified_after))
    action = catalog.create_or_update_table(spark, name, root)
    return catalog.summary(spark.table(name), name, action, catalog.parquet_bytes(spark, root))


def registered_day_counts(spark: SparkSession, name: str, root: str) -> DataFrame:
    """Register the lake as ``name`` and count the rows of each day through the table.

    Notes, markers and backup copies beside the Parquet files change nothing.
    """
    register_lake_table(spark, name, root).collect()
    return spark.table(name).groupBy("date").agg(F.count(F.lit(1)).alias("trip_rows"))


def register_dry_run(spark: SparkSession, name: str, root: str) -> DataFrame:
    """What registering would report, without touching the catalog or the lake."""
    action = catalog.planned_action(spark, name)
    return catalog.summary(read_lake_or_empty(spark, root), name, action, catalog.parquet_bytes(spark, root))


def ingest_register_analyze(
    spark: SparkSession,
    trips: DataFrame,
    first_run: str | dt.date,
    last_run: str | dt.date,
    root: str,
    name: str,
    lag_days: int = 200,
    cap: int | None = None,
) -> DataFrame:
    """Load lagged days, register the lake as ``name``, then count distinct trips per day from the table."""
    first, last = lagged_days(first_run, last_run, lag_days)
    days = replace_days(spark, slice_days(trips, first, last, cap), root)
    register_lake_table(spark, name, root).collect()
    loaded = F.col("date").isin([F.lit(str(d)).cast("date") for d in days])
    return analyses.daily_trip_count(spark.table(name).where(loaded))


