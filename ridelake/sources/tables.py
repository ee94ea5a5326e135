"""Reading the source tables.

A source is any Spark-readable relation with the trip columns; jobs take a
``DataFrame`` so a catalog table, a JDBC read or a Parquet folder all work.  For
folders of Parquet tables (``<dir>/<name>.parquet``) ``read_table`` is the one
place that knows the layout.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession



def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` inside a folder of Parquet tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from a folder of Parquet tables."""
    return spark.read.parquet(table_path(tables_dir, name))


def read_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The source trip table."""
    return read_table(spark, tables_dir, "trips")
