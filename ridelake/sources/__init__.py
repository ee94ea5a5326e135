"""Sources and sinks: the given tables, the Parquet lake, its catalog table and validation."""
