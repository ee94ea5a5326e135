"""Audits over object listings of lake buckets.

A listing row names one object in a bucket.  The lake's data files live at
``trips/date=YYYY-MM-DD/hour=HH/part-NNNNN-<write id>.c000...parquet``; anything
else there is a checksum, a file in a malformed partition, an object outside the
lake, or other clutter.  The plans classify every object, find partitions still
holding files of earlier writes, and total data per day, all as aggregations
over the listing, which scales with the number of objects.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Data-file names under the lake prefix: real partition directories, then a visible Parquet file.
_DATA_PATH = r"^trips/date=([0-9]{4}-[0-9]{2}-[0-9]{2})/hour=([01][0-9]|2[0-3])/([^/]+)$"
# The write id inside a Spark part-file name: 'part-NNNNN-<write id>.c000'.
_WRITE_ID = r"part-[0-9]{5}-(.+?)\.c000"


def _is_calendar_date(text: Column) -> Column:
    parsed = F.try_to_date(text, "yyyy-MM-dd")
    return parsed.isNotNull() & (F.date_format(parsed, "yyyy-MM-dd") == text)


def object_kind(name: Column | str = "object_name", size: Column | str = "size_bytes") -> Column:
    """Classify an object name; tests apply in order and are case-sensitive.

    ``checksum`` (ends in ``.crc``), ``outside_lake`` (not under ``trips/``),
    ``data`` / ``empty_data`` (a visible ``.parquet`` file directly inside a
    well-formed ``date=``/``hour=`` directory, non-empty or empty),
    ``bad_partition`` (any other ``.parquet`` under ``trips/``), else ``other``.
    """
    n = F.col(name) if isinstance(name, str) else name
    s = F.col(size) if isinstance(size, str) else size
    date_text = F.regexp_extract(n, _DATA_PATH, 1)
    file_name = F.regexp_extract(n, _DATA_PATH, 3)
    well_placed = (
        n.rlike(_DATA_PATH)
        & _is_calendar_date(date_text)
        & ~file_name.startswith(".")
        & ~file_name.startswith("_")
        & file_name.endswith(".parquet")
    )
    return (
        F.when(n.endswith(".crc"), F.lit("checksum"))
        .when(~n.startswith("trips/"), F.lit("outside_lake"))
        .when(well_placed & (s > 0), F.lit("data"))
        .when(well_placed, F.lit("empty_data"))
        .when(n.endswith(".parquet"), F.lit("bad_partition"))
        .otherwise(F.lit("other"))
    )


def lake_object_audit(objects: DataFrame) -> DataFrame:
    """One row per listed object with its kind."""
    return objects.select("bucket", "object_name", object_kind().alias("kind"))


# DuckDB form of the classification, shared by the listing reference queries.
OBJECT_KINDS_SQL = """
WITH k AS (
  SELECT *, regexp_extract(object_name, '^trips/date=([0-9]{4}-[0-9]{2}-[0-9]{2})/hour=([01][0-9]|2[0-3])/([^/]+)$', 1) AS dtxt,
         regexp_extract(object_name, '^trips/date=([0-9]{4}-[0-9]{2}-[0-9]{2})/hour=([01][0-9]|2[0-3])/([^/]+)$', 2) AS htxt,
         regexp_extract(object_name, '^trips/date=([0-9]{4}-[0-9]{2}-[0-9]{2})/hour=([01][0-9]|2[0-3])/([^/]+)$', 3) AS fname
  FROM lake_objects),
c AS (
  SELECT *, (regexp_matches(object_name, '^trips/date=([0-9]{4}-[0-9]{2}-[0-9]{2})/hour=([01][0-9]|2[0-3])/([^/]+)$')
             AND strftime(TRY_STRPTIME(dtxt, '%Y-%m-%d'), '%Y-%m-%d') = dtxt
             AND NOT starts_with(fname, '.') AND NOT starts_with(fname, '_')
             AND ends_with(fname, '.parquet')) AS wp
  FROM k),
kinds AS (
  SELECT *, CASE WHEN ends_with(object_name, '.crc') THEN 'checksum'
                 WHEN NOT starts_with(object_name, 'trips/') THEN 'outside_lake'
                 WHEN wp AND size_bytes > 0 THEN 'data'
                 WHEN wp THEN 'empty_data'
                 WHEN ends_with(object_name, '.parquet') THEN 'bad_partition'
                 ELSE 'other' END AS kind
  FROM c)
"""

LAKE_OBJECT_AUDIT_SQL = OBJECT_KINDS_SQL + "SELECT bucket, object_name, kind FROM kinds"


def lake_data_files(objects: DataFrame, kinds: list[str]) -> DataFrame:
    k = objects.withColumn("kind", object_kind()).where(F.col("kind").isin(kinds))
    return k.select(
        "bucket",
        F.to_date(F.regexp_extract("object_name", _DATA_PATH, 1)).alias("date"),
        F.regexp_extract("object_name", _DATA_PATH, 2).alias("hour"),
        F.regexp_extract(F.regexp_extract("object_name", _DATA_PATH, 3), _WRITE_ID, 1).alias("write_id"),
        "size_bytes",
        "updated_at",
        "generation",
    )


def rerun_duplicate_files(objects: DataFrame) -> DataFrame:
    """Partitions holding files from two or more writes, with the stale files and bytes.

    The latest write is the one owning the file with the latest ``updated_at``
    (ties: larger ``generation``); every other write's files are stale.  Files
    are first summed per write, then per partition, with no join back.
    """
    files = lake_data_files(objects, ["data", "empty_data"])
    per_write = files.groupBy("bucket", "date", "hour", "write_id").agg(
        F.count(F.lit(1)).alias("files"),
        F.sum("size_bytes").alias("bytes"),
        F.max(F.struct("updated_at", "generation")).alias("newest"),
    )
    per_part = per_write.groupBy("bucket", "date", "hour").agg(
        F.count(F.lit(1)).alias("writes"),
        F.max(F.struct("newest", "write_id", "files", "bytes")).alias("latest"),
        F.sum("files").alias("all_files"),
        F.sum("bytes").alias("all_bytes"),
    )
    return per_part.where(F.col("writes") >= 2).select(
        "bucket",
        "date",
        "hour",
        "writes",
        F.col("latest.write_id").alias("latest_write_id"),
        (F.col("all_files") - F.col("latest.files")).cast("bigint").alias("stale_files"),
        (F.col("all_bytes") - F.col("latest.bytes")).cast("bigint").alias("stale_bytes"),
    )


_DATA_FILES_SQL = (
    OBJECT_KINDS_SQL
    + """,
f AS (SELECT bucket, CAST(dtxt AS DATE) AS date, htxt AS hour,
             regexp_extract(fname, 'part-[0-9]{5}-(.+?)\\.c000', 1) AS write_id,
             size_bytes, updated_at, generation, kind
      FROM kinds)
"""
)

RERUN_DUPLICATE_FILES_SQL = (
    _DATA_FILES_SQL
    + """,
w AS (SELECT bucket, date, hour, write_id, count(*) AS files, sum(size_bytes) AS bytes,
             max((updated_at, generation)) AS newest
      FROM f WHERE kind IN ('data', 'empty_data') GROUP BY ALL),
p AS (SELECT bucket, date, hour, count(*) AS writes,
             arg_max(write_id, (newest, write_id)) AS latest_write_id,
             sum(files) - arg_max(files, (newest, write_id)) AS stale_files,
             sum(bytes) - arg_max(bytes, (newest, write_id)) AS stale_bytes
      FROM w GROUP BY ALL)
SELECT bucket, date, hour, writes, latest_write_id, CAST(stale_files AS BIGINT) AS stale_files,
       CAST(stale_bytes AS BIGINT) AS stale_bytes
FROM p WHERE writes >= 2
"""
)


def lake_bytes_by_day(objects: DataFrame) -> DataFrame:
    """Per bucket and day: non-empty data files, their bytes and the distinct hours holding them."""
    files = lake_data_files(objects, ["data"])
    return files.groupBy("bucket", "date").agg(
        F.count(F.lit(1)).alias("files"),
        F.sum("size_bytes").cast("bigint").alias("bytes"),
        F.count_distinct("hour").alias("hours"),
    )


LAKE_BYTES_BY_DAY_SQL = (
    _DATA_FILES_SQL
    + """
SELECT bucket, date, count(*) AS files, CAST(sum(size_bytes) AS BIGINT) AS bytes,
       count(DISTINCT hour) AS hours
FROM f WHERE kind = 'data' GROUP BY 1, 2
"""
)


def small_file_report(objects: DataFrame) -> DataFrame:
    """Partitions with two or more data files (empty ones included): compaction candidates."""
    files = lake_data_files(objects, ["data", "empty_data"])
    return (
        files.groupBy("bucket", "date", "hour")
        .agg(
            F.count(F.lit(1)).alias("files"),
            F.sum("size_bytes").cast("bigint").alias("bytes"),
            F.min("size_bytes").alias("smallest_bytes"),
        )
        .where(F.col("files") >= 2)
    )


SMALL_FILE_REPORT_SQL = (
    _DATA_FILES_SQL
    + """
SELECT bucket, date, hour, count(*) AS files, CAST(sum(size_bytes) AS BIGINT) AS bytes,
       min(size_bytes) AS smallest_bytes
FROM f WHERE kind IN ('data', 'empty_data') GROUP BY 1, 2, 3 HAVING count(*) >= 2
"""
)
