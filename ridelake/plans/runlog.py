"""Plans over the ingest run log.

Each run loads the day that lies ``lag`` days (200 by default) before its logical
run date, capped by the row limit in its settings text.  These plans resolve the
settings, choose the run each target day should follow, and list the days whose
latest attempt did not succeed, so a restart reloads exactly those.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.functions.conf import DEFAULT_LAG_DAYS, DEFAULT_ROW_LIMIT, run_settings, target_day


def resolve_load_runs(
    runs: DataFrame, lag_days: int = DEFAULT_LAG_DAYS, default_limit: int = DEFAULT_ROW_LIMIT
) -> DataFrame:
    """One row per run: its target day, row cap, bucket, and whether its settings are valid.

    Invalid runs keep their row with ``valid = false`` and a ``reason``
    (``malformed_conf`` or ``bad_limit``), which quarantines them from planning.
    """
    s = run_settings("conf", default_limit)
    return runs.select(
        "run_id",
        target_day("execution_ts", lag_days).alias("target_date"),
        s.row_limit.alias("row_limit"),
        s.bucket_name.alias("bucket_name"),
        s.valid.alias("valid"),
        s.reason.alias("reason"),
    )


# DuckDB form of the settings rules, shared by the run-log reference queries.
_RESOLVED_RUNS_SQL = """
WITH p AS (
  SELECT run_id, started_at, state, CAST(execution_ts AS DATE) - INTERVAL 200 DAY AS td, conf,
         (conf IS NULL OR trim(conf) = '') AS empty,
         CASE WHEN conf IS NULL OR trim(conf) = '' THEN NULL
              WHEN json_valid(conf) AND json_type(conf) = 'OBJECT' THEN TRUE ELSE FALSE END AS obj
  FROM load_runs),
q AS (
  SELECT *, CASE WHEN obj THEN list_contains(json_keys(conf), 'limit') END AS has_limit,
         CASE WHEN obj THEN conf ->> '$.limit' END AS raw_limit,
         CASE WHEN obj THEN conf ->> '$.bucket_name' END AS bucket
  FROM p),
r AS (
  SELECT *, CASE WHEN regexp_full_match(raw_limit, '[0-9]+') THEN TRY_CAST(raw_limit AS BIGINT) END AS lv
  FROM q),
s AS (
  SELECT run_id, started_at, state, CAST(td AS DATE) AS target_date, bucket AS bucket_name,
         CASE WHEN empty THEN 1000 WHEN NOT obj THEN NULL WHEN NOT has_limit THEN 1000
              WHEN lv > 0 THEN lv END AS row_limit,
         CASE WHEN empty THEN NULL WHEN NOT obj THEN 'malformed_conf' WHEN NOT has_limit THEN NULL
              WHEN lv > 0 THEN NULL ELSE 'bad_limit' END AS reason
  FROM r)
"""

RESOLVE_LOAD_RUNS_SQL = (
    _RESOLVED_RUNS_SQL
    + """
SELECT run_id, target_date, CAST(row_limit AS BIGINT) AS row_limit, bucket_name,
       reason IS NULL AS valid, reason FROM s
"""
)


def load_plan_latest_run(
    runs: DataFrame, lag_days: int = DEFAULT_LAG_DAYS, default_limit: int = DEFAULT_ROW_LIMIT
) -> DataFrame:
    """Per target day, the valid run (any state) with the latest start; ties to the larger run id."""
    resolved = resolve_load_runs(runs, lag_days, default_limit).join(
        runs.select("run_id", "started_at"), "run_id"
    )
    valid = resolved.where("valid")
    best = valid.groupBy("target_date").agg(
        F.max(F.struct("started_at", "run_id", "row_limit")).alias("w"),
        F.count(F.lit(1)).alias("valid_runs"),
    )
    return best.select(
        "target_date",
        F.col("w.run_id").alias("run_id"),
        F.col("w.row_limit").alias("row_limit"),
        "valid_runs",
    )


LOAD_PLAN_LATEST_RUN_SQL = (
    _RESOLVED_RUNS_SQL
    + """
SELECT target_date, arg_max(run_id, (started_at, run_id)) AS run_id,
       CAST(arg_max(row_limit, (started_at, run_id)) AS BIGINT) AS row_limit, count(*) AS valid_runs
FROM s WHERE reason IS NULL GROUP BY 1
"""
)


def pending_load_days(runs: DataFrame, lag_days: int = DEFAULT_LAG_DAYS) -> DataFrame:
    """Target days whose latest attempt (latest start, ties to larger run id) did not succeed."""
    per_day = runs.groupBy(target_day("execution_ts", lag_days).alias("target_date")).agg(
        F.max(F.struct("started_at", "run_id", "state")).alias("last"),
        F.count(F.lit(1)).alias("attempts"),
    )
    return per_day.where(F.col("last.state") != "success").select(
        "target_date",
        F.col("last.run_id").alias("last_run_id"),
        F.col("last.state").alias("last_state"),
        "attempts",
    )


PENDING_LOAD_DAYS_SQL = """
WITH r AS (SELECT CAST(CAST(execution_ts AS DATE) - INTERVAL 200 DAY AS DATE) AS target_date, *
           FROM load_runs),
g AS (SELECT target_date, arg_max(run_id, (started_at, run_id)) AS last_run_id,
             arg_max(state, (started_at, run_id)) AS last_state, count(*) AS attempts
      FROM r GROUP BY 1)
SELECT * FROM g WHERE last_state IS DISTINCT FROM 'success'
"""
