"""The declared trip schema and conformance of drifting inputs to it.

One ``StructType`` governs both sides of the lake: writers cast to it, readers
project through it.  The two station ids deliberately have different types: the
start station is a number and the end station is free text, so they are never
compared without an explicit conversion.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The ten source columns of a trip, in declared order, with their declared types.
SOURCE_SCHEMA = T.StructType(
    [
        T.StructField("trip_id", T.StringType()),
        T.StructField("subscriber_type", T.StringType()),
        T.StructField("bikeid", T.StringType()),
        T.StructField("start_time", T.TimestampNTZType()),
        T.StructField("start_station_id", T.LongType()),
        T.StructField("start_station_name", T.StringType()),
        T.StructField("end_time", T.TimestampNTZType()),
        T.StructField("end_station_id", T.StringType()),
        T.StructField("end_station_name", T.StringType()),
        T.StructField("duration_minutes", T.LongType()),
    ]
)

# The two partition columns the lake adds: the start date and the two-digit start hour.
PARTITION_SCHEMA = T.StructType(
    [
        T.StructField("date", T.DateType()),
        T.StructField("hour", T.StringType()),
    ]
)

TRIP_SCHEMA = T.StructType(SOURCE_SCHEMA.fields + PARTITION_SCHEMA.fields)

SOURCE_COLUMNS = [f.name for f in SOURCE_SCHEMA.fields]
TRIP_COLUMNS = [f.name for f in TRIP_SCHEMA.fields]
PARTITION_COLUMNS = ["date", "hour"]


class SchemaConformanceError(ValueError):
    """Raised when a source column cannot be converted to its declared type."""


def _strict_cast(col: Column, name: str, target: T.DataType) -> Column:
    """Cast ``col`` to ``target``; a non-NULL value that does not convert raises.

    ``try_cast`` gives NULL for values that do not convert; comparing that with the
    input's own nullness finds them without depending on the session's ANSI mode.
    The error message names the column so a failing batch is easy to trace.
    """
    converted = col.try_cast(target)
    message = F.lit(f"column {name} holds a value that is not a valid {target.simpleString()}: ")
    return F.when(
        col.isNotNull() & converted.isNull(),
        F.raise_error(F.concat(message, col.cast("string"))),
    ).otherwise(converted).cast(target)


def conform_to_source(df: DataFrame, strict: bool = True) -> DataFrame:
    """Project ``df`` onto the ten declared source columns.

    Declared columns are cast to their declared types, missing ones become typed
    NULLs and undeclared columns are dropped.  With ``strict`` a value that does not
    convert (for example non-numeric text in a bigint column) fails the job with an
    error naming the column instead of silently becoming NULL.
    """
    present = {f.name: f.dataType for f in df.schema.fields}
    cols = []
    for field in SOURCE_SCHEMA.fields:
        if field.name not in present:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
        elif present[field.name] == field.dataType:
            cols.append(F.col(field.name))
        elif strict:
            cols.append(_strict_cast(F.col(field.name), field.name, field.dataType).alias(field.name))
        else:
            cols.append(F.col(field.name).try_cast(field.dataType).alias(field.name))
    return df.select(*cols)
