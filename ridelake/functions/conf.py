"""Expressions that read an ingest run's settings from its raw JSON text.

Operators type run settings by hand, so the text may be empty, malformed, or hold
the row cap as a number, as digit text or as something invalid.  The rules:

* NULL, empty text, ``{}`` or an object without the key ``limit`` (exact case)
  give the default cap.
* Text that is not a JSON object makes the run invalid: ``malformed_conf``.
* ``limit`` given as a positive integer, as a JSON number or as text of digits
  only, is the cap; any other value (zero, negative, fraction, other text, JSON
  null) makes the run invalid: ``bad_limit``.
* ``bucket_name`` is carried as given; other keys are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The cap a run applies when its settings name none.
DEFAULT_ROW_LIMIT = 1000
# Days between a run's logical date and the day it loads.
DEFAULT_LAG_DAYS = 200


def target_day(execution_ts: Column | str = "execution_ts", lag_days: int = DEFAULT_LAG_DAYS) -> Column:
    """The day a run loads: the date of its logical run time minus the lag."""
    ts = F.col(execution_ts) if isinstance(execution_ts, str) else execution_ts
    return F.date_sub(F.to_date(ts), lag_days)


def run_settings(conf: Column | str = "conf", default_limit: int = DEFAULT_ROW_LIMIT) -> Column:
    """A struct ``(row_limit, bucket_name, valid, reason)`` resolved from the conf text."""
    c = F.col(conf) if isinstance(conf, str) else conf
    empty = c.isNull() | (F.trim(c) == "")
    # As the only element of an array, trailing text or a second brace no longer passes for an object.
    strict = F.from_json(
        F.concat(F.lit("["), c, F.lit("]")), "array<map<string,string>>", {"allowSingleQuotes": "false"}
    )
    keys = F.when((F.size(strict) == 1) & strict[0].isNotNull(), F.json_object_keys(c))
    has_limit = F.array_contains(keys, "limit")
    raw_limit = F.get_json_object(c, "$.limit")
    limit_value = F.when(raw_limit.rlike(r"^[0-9]+\z"), raw_limit.try_cast("bigint"))
    good_limit = limit_value.isNotNull() & (limit_value > 0)
    row_limit = (
        F.when(empty, F.lit(default_limit).cast("bigint"))
        .when(keys.isNull(), F.lit(None).cast("bigint"))
        .when(~has_limit, F.lit(default_limit).cast("bigint"))
        .when(good_limit, limit_value)
    )
    reason = (
        F.when(empty, F.lit(None).cast("string"))
        .when(keys.isNull(), F.lit("malformed_conf"))
        .when(~has_limit, F.lit(None).cast("string"))
        .when(good_limit, F.lit(None).cast("string"))
        .otherwise(F.lit("bad_limit"))
    )
    bucket = F.when(~empty & keys.isNotNull(), F.get_json_object(c, "$.bucket_name"))
    return F.struct(
        row_limit.alias("row_limit"),
        bucket.alias("bucket_name"),
        reason.isNull().alias("valid"),
        reason.alias("reason"),
    )
