"""Keeping a catalog table in step with the lake.

The table is external: it owns no files, only the declared schema, the
``date``/``hour`` partitioning and the lake's location, so dropping it never
deletes data.  Reads find the partitions in the lake's directories and skip files
that are not Parquet.  Registration creates the table when missing and otherwise
updates it; either way cached file listings are dropped, so new and replaced days
appear.  A table of the same name that owns its data (a managed table) is never touched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridelake.schema import TRIP_SCHEMA
from ridelake.sources import fs

# The lake's day and hour directories below its root.
DAY_GLOB = "/date=*"
HOUR_GLOB = "/date=*/hour=*"


class CatalogError(RuntimeError):
    """Raised when a table cannot be registered safely."""


def quote_name(name: str) -> str:
    """Quote a dotted table name part by part for use in SQL text."""
    parts = name.split(".")
    if not all(parts):
        raise CatalogError(f"invalid table name {name!r}")
    return ".".join("`" + p.replace("`", "``") + "`" for p in parts)


def _sql_text(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def declared_columns_ddl() -> str:
    """The declared schema as a column list for ``CREATE TABLE``."""
    return ", ".join(f"`{f.name}` {f.dataType.simpleString().upper()}" for f in TRIP_SCHEMA.fields)


def table_location(spark: SparkSession, name: str) -> str | None:
    """The location a table points at, fully qualified."""
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {quote_name(name)}").where(F.col("col_name") == "Location").collect()
    return rows[0]["data_type"].rstrip("/") if rows else None


def table_kind(spark: SparkSession, name: str) -> str | None:
    """``EXTERNAL``, ``MANAGED``, ``VIEW`` ... or None when no table has that name."""
    if not spark.catalog.tableExists(name):
        return None
    return spark.catalog.getTable(name).tableType


def planned_action(spark: SparkSession, name: str) -> str:
    """``create`` when no table has the name, else ``update``; refuses names held by other table kinds."""
    kind = table_kind(spark, name)
    if kind is None:
        return "create"
    if kind != "EXTERNAL":
        raise CatalogError(f"{name} is a {kind.lower()} table; refusing to replace it")
    return "update"


def _schema_matches(spark: SparkSession, name: str) -> bool:
    current = [(f.name, f.dataType) for f in spark.table(name).schema.fields]
    return current == [(f.name, f.dataType) for f in TRIP_SCHEMA.fields]


def _data_location(spark: SparkSession, root: str) -> str:
    """Where the table finds the lake's partitions.

    Naming the day directories keeps listings short, but Spark takes a file beside the hour
    directories for one of another partitioning.  Where one lies there, the location names
    the hour directories.  A lake without days is named by its root.
    """
    inside = [path.rsplit("/", 1)[1] for path in fs.glob(spark, f"{root}{DAY_GLOB}/*")]
    if any(not name.startswith(("hour=", ".", "_")) for name in inside):
        return root + HOUR_GLOB
    return root + DAY_GLOB if inside else root


def _create(spark: SparkSession, name: str, root: str) -> None:
    """Create the table so that it reads the lake's ``*.parquet`` files and nothing else beside them.

    Spark applies a file name filter only where it finds the partitions in the
    directories itself, so the catalog is told not to keep a list of them.  The location
    names directories below the root, as files outside them would stop that search.
    """
    location = _data_location(spark, root)
    base = "" if location == root else f", basePath {_sql_text(root)}"
    setting = "spark.sql.hive.manageFilesourcePartitions"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "false")
    try:
        spark.sql(
            f"CREATE TABLE {quote_name(name)} ({declared_columns_ddl()}) USING parquet "
            f"OPTIONS (pathGlobFilter '*.parquet'{base}) "
            f"PARTITIONED BY (`date`, `hour`) LOCATION {_sql_text(location)}"
        )
    finally:
        spark.conf.set(setting, before)


def _finds_partitions(spark: SparkSession, name: str) -> bool:
    """Whether reads of the table list its directories rather than partitions kept in the catalog."""
    described = spark.sql(f"DESCRIBE TABLE EXTENDED {quote_name(name)}")
    return described.where("col_name = 'Partition Provider'").isEmpty()


def create_or_update_table(spark: SparkSession, name: str, root: str) -> str:
    """Point external table ``name`` at the lake ``root``; returns ``create`` or ``update``.

    An existing external table with the declared schema and location only drops its
    cached file listings.  One that differs is dropped and created again; dropping an
    external table removes no files.
    """
    action = planned_action(spark, name)
    location = fs.qualify(spark, root)
    if action == "create":
        _create(spark, name, location)
    elif table_location(spark, name) != _data_location(spark, location) or not _schema_matches(spark, name) or not _finds_partitions(spark, name):
        spark.sql(f"DROP TABLE {quote_name(name)}")
        _create(spark, name, location)
    spark.sql(f"REFRESH TABLE {quote_name(name)}")
    spark.catalog.refreshByPath(location)
    return action


def parquet_bytes(spark: SparkSession, root: str) -> int:
    """Total size of the visible ``*.parquet`` files under ``root`` (0 when there are none).

    The listing is a ``binaryFile`` scan that selects only ``length``, so no file
    content is read.
    """
    if not fs.exists(spark, root):
        return 0
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.parquet")
        .option("recursiveFileLookup", "true")
        .load(root)
        .select("length")
    )
    total = files.agg(F.sum("length")).first()[0]
    return int(total or 0)


SUMMARY_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("action", T.StringType()),
        T.StructField("num_rows", T.LongType()),
        T.StructField("num_bytes", T.LongType()),
    ]
)


def summary(rows: DataFrame, name: str, action: str, num_bytes: int) -> DataFrame:
    """One-row summary: the row count of ``rows`` with the name, action and byte size."""
    return rows.agg(F.count(F.lit(1)).alias("num_rows")).select(
        F.lit(name).alias("table_name"),
        F.lit(action).alias("action"),
        F.col("num_rows"),
        F.lit(num_bytes).cast("bigint").alias("num_bytes"),
    )


def table_stats(spark: SparkSession, name: str) -> DataFrame:
    """The table's name, the rows readable through it and the bytes of its Parquet data files."""
    location = table_location(spark, name).split(DAY_GLOB)[0]
    stats = summary(spark.table(name), name, "", parquet_bytes(spark, location))
    return stats.select("table_name", "num_rows", "num_bytes")
