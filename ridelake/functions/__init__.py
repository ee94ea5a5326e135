"""Column expressions shared by the jobs and analyses.

All of them are built from ``pyspark.sql.functions`` so they stay inside
whole-stage code generation; none needs Python at run time.
"""

from ridelake.functions.columns import (
    hour_of_day,
    hour_start,
    hour_text,
    month_start,
    station_number,
    trip_date,
    weekday_iso,
)
from ridelake.functions.conf import run_settings, target_day

__all__ = [
    "hour_of_day",
    "hour_start",
    "hour_text",
    "month_start",
    "station_number",
    "trip_date",
    "weekday_iso",
    "run_settings",
    "target_day",
]
