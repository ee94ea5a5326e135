"""Run-log resolution and lake listing audits against DuckDB statements, on the given tables."""

from __future__ import annotations

import pytest

from ridelake.plans import objects, runlog
from ridelake.sources.tables import read_table
from tests.helpers import assert_same_rows, duck_tables

RUNLOG = [
    (runlog.resolve_load_runs, runlog.RESOLVE_LOAD_RUNS_SQL),
    (runlog.load_plan_latest_run, runlog.LOAD_PLAN_LATEST_RUN_SQL),
    (runlog.pending_load_days, runlog.PENDING_LOAD_DAYS_SQL),
]
LISTINGS = [
    (objects.lake_object_audit, objects.LAKE_OBJECT_AUDIT_SQL),
    (objects.rerun_duplicate_files, objects.RERUN_DUPLICATE_FILES_SQL),
    (objects.lake_bytes_by_day, objects.LAKE_BYTES_BY_DAY_SQL),
    (objects.small_file_report, objects.SMALL_FILE_REPORT_SQL),
]


@pytest.mark.parametrize("fn,sql", RUNLOG, ids=[f.__name__ for f, _ in RUNLOG])
def test_run_log(spark, odd_dir, fn, sql):
    assert_same_rows(fn(read_table(spark, odd_dir, "load_runs")), duck_tables(odd_dir), sql)


@pytest.mark.parametrize("fn,sql", LISTINGS, ids=[f.__name__ for f, _ in LISTINGS])
def test_listings(spark, sf01, fn, sql):
    assert_same_rows(fn(read_table(spark, sf01, "lake_objects")), duck_tables(sf01), sql)


def test_settings_rules_on_made_up_confs(spark):
    confs = [
        None, "", "{}", '{"limit": 250}', '{"limit": "300"}', '{"LIMIT": 5}', '{"limit": 0}', '{"limit": -1}',
        '{"limit": 2.5}', '{"limit": "all"}', "{limit: 10}", '{"days_ago": 3}', '{"bucket_name": "b", "limit": 7}',
        '{"limit": null}', "[1, 2]",
    ]
    runs = spark.createDataFrame(
        [(i, "2024-08-18 00:00:00", c) for i, c in enumerate(confs)], "run_id bigint, ts string, conf string"
    ).selectExpr("run_id", "cast(ts as timestamp_ntz) as execution_ts", "conf")
    got = {r["run_id"]: (r["row_limit"], r["bucket_name"], r["reason"]) for r in runlog.resolve_load_runs(runs).collect()}
    assert [got[i] for i in range(len(confs))] == [
        (1000, None, None), (1000, None, None), (1000, None, None), (250, None, None), (300, None, None),
        (1000, None, None), (None, None, "bad_limit"), (None, None, "bad_limit"), (None, None, "bad_limit"),
        (None, None, "bad_limit"), (None, None, "malformed_conf"), (1000, None, None), (7, "b", None),
        (None, None, "bad_limit"), (None, None, "malformed_conf"),
    ]
