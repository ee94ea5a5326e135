"""Time bucketing and station-id expressions over the trip columns.

Trip timestamps are ``timestamp_ntz`` holding UTC wall-clock time.  Every helper
here works on that type directly, so no result depends on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def trip_date(ts: Column | str = "start_time") -> Column:
    """Calendar date of a timestamp; NULL for NULL."""
    return F.to_date(_c(ts))


def hour_of_day(ts: Column | str = "start_time") -> Column:
    """Hour 0 to 23 of a timestamp, as bigint."""
    return F.hour(_c(ts)).cast("bigint")


def hour_text(ts: Column | str = "start_time") -> Column:
    """Hour of a timestamp as two-digit text '00' to '23', the lake's partition value."""
    return F.lpad(F.hour(_c(ts)).cast("string"), 2, "0")


def hour_start(ts: Column | str = "start_time") -> Column:
    """The timestamp truncated to its hour, kept as ``timestamp_ntz``."""
    t = _c(ts)
    return F.make_timestamp_ntz(
        F.year(t), F.month(t), F.dayofmonth(t), F.hour(t), F.lit(0), F.lit(0)
    )


def month_start(ts: Column | str = "start_time") -> Column:
    """First day of the month of the timestamp's date, as a date."""
    return F.trunc(F.to_date(_c(ts)), "month")


def weekday_iso(ts: Column | str = "start_time") -> Column:
    """ISO weekday of the timestamp's date: 1 = Monday to 7 = Sunday."""
    return ((F.dayofweek(_c(ts)) + 5) % 7 + 1).cast("bigint")


def station_number(text: Column | str = "end_station_id") -> Column:
    """The station a free-text station id names, or NULL.

    Text naming a station consists only of ASCII digits (leading zeros allowed,
    no spaces or signs); its value is that integer.  Anything else, including
    digit strings too long for a bigint, names no station.
    """
    t = _c(text)
    return F.when(t.rlike(r"^[0-9]+\z"), t.try_cast("bigint"))


def is_canonical_station_text(text: Column | str = "end_station_id") -> Column:
    """True when the text is a plain station number: digits, no leading zero, no spaces."""
    return _c(text).rlike(r"^(0|[1-9][0-9]*)\z")


def strip_white_space(text: Column | str) -> Column:
    """Remove leading and trailing white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(_c(text), r"^\s+|\s+$", "")
