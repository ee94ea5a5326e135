"""ridelake: ingest, manage and analyse bicycle-hire trip records on Apache Spark.

The library loads trips from any Spark-readable source into a Parquet lake laid out
as ``date=YYYY-MM-DD/hour=HH``, replaces days cleanly on re-runs, validates the lake,
keeps a catalog table in step with it and answers ridership questions over it.
Every job is a DataFrame plan; Catalyst and AQE choose the physical strategy.
"""

from ridelake.schema import SOURCE_COLUMNS, TRIP_SCHEMA, SOURCE_SCHEMA, conform_to_source

__all__ = ["SOURCE_COLUMNS", "TRIP_SCHEMA", "SOURCE_SCHEMA", "conform_to_source"]
