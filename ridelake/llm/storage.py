"""Intermediate tables that outlive lost executors, and schemas of what tasks return."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ridelake.sources.workspace import new_folder


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as Parquet under the cluster's shared checkpoint folder and read it back.

    This cuts the lineage, so later steps never repeat the work above it, and a lost
    executor costs only the tasks it was running.
    """
    path = new_folder(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def other_fields(df: DataFrame, replaced: str) -> list[str]:
    """The columns of ``df`` but for ``replaced``, as fields of a schema text."""
    return [f"`{f.name.replace('`', '``')}` {f.dataType.simpleString()}" for f in df.schema if f.name != replaced]
