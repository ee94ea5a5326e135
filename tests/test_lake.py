"""Lake loads, day replacement, resumable loads, feed merges and schema drift on small made-up trips."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from ridelake.operators.slicing import cap_days, with_partition_columns
from ridelake.plans import lakeops, loads
from ridelake.schema import TRIP_COLUMNS
from ridelake.sources.lake import read_lake, read_lake_days
from tests.helpers import NINE_ROWS, canonical, expect_failure, trips_frame, ts

D = dt.date


def lake_rows(spark, root):
    return canonical(tuple(r) for r in read_lake(spark, root).select(*TRIP_COLUMNS).collect())


def count_by_day(spark, root):
    return {r["date"]: r["count"] for r in read_lake(spark, root).groupBy("date").count().collect()}


def local(path):
    return path[len("file:") :] if path.startswith("file:") else path


@pytest.fixture(scope="module")
def nine(spark):
    return trips_frame(spark, NINE_ROWS)


def test_ingest_day_writes_hour_directories_and_reads_hour_as_text(spark, nine, workdir):
    got = loads.ingest_day(spark, nine, "2024-01-31", workdir)
    assert got.count() == 5
    assert sorted(r["hour"] for r in got.select("hour").distinct().collect()) == ["00", "07", "23"]
    assert got.schema["hour"].dataType.simpleString() == "string"
    assert sorted(os.listdir(os.path.join(local(workdir), "date=2024-01-31"))) == ["hour=00", "hour=07", "hour=23"]


def test_ingest_twice_equals_once_and_other_days_untouched(spark, nine, workdir):
    loads.ingest_day(spark, nine, "2024-01-31", workdir)
    loads.ingest_day(spark, nine, "2024-02-01", workdir)
    first = lake_rows(spark, workdir)
    loads.ingest_day(spark, nine, "2024-01-31", workdir)
    assert lake_rows(spark, workdir) == first
    assert count_by_day(spark, workdir) == {D(2024, 1, 31): 5, D(2024, 2, 1): 3}


def test_reingest_shrunk_day_removes_stale_hours(spark, nine, workdir):
    loads.ingest_day(spark, nine, "2024-01-31", workdir)
    without_t4 = nine.where(F.col("trip_id").isNull() | (F.col("trip_id") != "t4"))
    got = loads.ingest_day(spark, without_t4, "2024-01-31", workdir)
    assert got.count() == 4
    assert not os.path.exists(os.path.join(local(workdir), "date=2024-01-31", "hour=23"))


def test_range_reload_of_shrunk_day_removes_stale_hours(spark, nine, workdir):
    loads.lagged_incremental_load(spark, nine, "2024-08-18", "2024-08-19", workdir)
    without_t4 = nine.where(F.col("trip_id").isNull() | (F.col("trip_id") != "t4"))
    loads.lagged_incremental_load(spark, without_t4, "2024-08-18", "2024-08-19", workdir)
    assert count_by_day(spark, workdir) == {D(2024, 1, 31): 4, D(2024, 2, 1): 3}


def test_empty_source_day_keeps_earlier_content(spark, nine, workdir):
    loads.ingest_day(spark, nine, "2024-01-31", workdir)
    got = loads.ingest_day(spark, nine.where("false"), "2024-01-31", workdir)
    assert got.count() == 5


def test_cap_keeps_earliest_rows(spark, nine, workdir):
    got = loads.ingest_day(spark, nine, "2024-01-31", workdir, cap=2)
    assert sorted((r["trip_id"], r["start_time"]) for r in got.collect()) == [
        ("t1", ts("2024-01-31 00:00:00")),
        ("t1", ts("2024-01-31 00:30:00")),
    ]


def test_lag_selects_day_and_null_start_never_loads(spark, nine, workdir):
    with_null = nine.unionByName(trips_frame(spark, [dict(trip_id="t9", start_time=None, duration_minutes=3)]))
    got = loads.lagged_incremental_load(spark, with_null, "2024-08-18", "2024-08-18", workdir)
    assert got.count() == 5
    assert read_lake(spark, workdir).where(F.col("start_time").isNull()).count() == 0


def test_range_load_equals_days_loaded_one_by_one(spark, nine, workdir):
    other = workdir + "-days"
    loads.lagged_incremental_load(spark, nine, "2024-08-18", "2024-09-16", workdir)
    for day in ["2024-02-29", "2024-01-31", "2024-02-01"]:
        loads.ingest_day(spark, nine, day, other)
    assert lake_rows(spark, workdir) == lake_rows(spark, other)


def test_capped_day_slices_law(spark, sf001):
    from ridelake.operators.slicing import capped_day_slices
    from ridelake.sources.tables import read_trips

    trips = read_trips(spark, sf001)
    capped = capped_day_slices(trips, 3).groupBy("date").count()
    source = trips.where(F.col("start_time").isNotNull()).groupBy(F.to_date("start_time").alias("date")).count()
    mismatched = capped.join(source.withColumnRenamed("count", "src"), "date", "full").where(
        F.coalesce(F.col("count"), F.lit(-1)) != F.least(F.col("src"), F.lit(3))
    )
    assert mismatched.count() == 0


def test_resume_after_interruption_equals_uninterrupted_load(spark, nine, workdir):
    expected_root = workdir + "-straight"
    loads.resumable_range_load(spark, nine, "2024-08-18", "2024-09-16", expected_root)
    # Interrupted run: 01-31 recorded complete, 02-01 half written, nothing recorded for the rest.
    first, last = loads.lagged_days("2024-08-18", "2024-09-16", 200)
    rows = loads.slice_days(nine, first, last)
    from ridelake.sources.lake import replace_days

    replace_days(spark, rows.where(F.col("date") == F.lit("2024-01-31").cast("date")), workdir)
    loads.record_completed(spark, workdir, loads.load_id_for(first, last, None), [D(2024, 1, 31)])
    replace_days(spark, rows.where((F.col("date") == F.lit("2024-02-01").cast("date")) & (F.col("hour") == "00")), workdir)
    loads.resumable_range_load(spark, nine, "2024-08-18", "2024-09-16", workdir)
    assert lake_rows(spark, workdir) == lake_rows(spark, expected_root)
    loads.resumable_range_load(spark, nine, "2024-08-18", "2024-09-16", workdir)
    assert lake_rows(spark, workdir) == lake_rows(spark, expected_root)


def test_backfill_from_run_log_follows_latest_valid_run(spark, nine, workdir):
    runs = spark.createDataFrame(
        [
            (1, ts("2024-08-18 00:00:00"), "scheduled", 1, "success", '{"limit": 1}', ts("2024-08-19 00:10:00"), None),
            (2, ts("2024-08-18 00:00:00"), "manual", 1, "success", '{"limit": 2}', ts("2024-08-19 00:20:00"), None),
            (3, ts("2024-08-18 00:00:00"), "manual", 1, "failed", '{"limit": -3}', ts("2024-08-19 00:30:00"), None),
            (4, ts("2024-08-19 00:00:00"), "scheduled", 1, "success", "{limit: 2", ts("2024-08-20 00:10:00"), None),
        ],
        "run_id bigint, execution_ts timestamp_ntz, run_type string, try_number bigint, state string, conf string,"
        " started_at timestamp_ntz, ended_at timestamp_ntz",
    )
    got = loads.backfill_from_run_log(spark, nine, runs, workdir)
    assert sorted(r["start_time"] for r in got.collect()) == [ts("2024-01-31 00:00:00"), ts("2024-01-31 00:30:00")]
    rejected = spark.read.parquet(f"{workdir}/_rejected_runs")
    assert sorted((r["run_id"], r["reason"]) for r in rejected.collect()) == [(3, "bad_limit"), (4, "malformed_conf")]


def feed_frame(spark, rows):
    cols = "feed_id bigint, received_at timestamp_ntz, op string, " + ", ".join(
        f"{f.name} {f.dataType.simpleString()}" for f in trips_frame(spark, []).schema.fields
    )
    return spark.createDataFrame(rows, cols)


def msg(feed_id, received, op, trip_id, start=None, duration=None, station=None):
    return (feed_id, ts(received), op, trip_id, None, None, ts(start) if start else None, station, None, None, None, None, duration)


def test_drifted_batches_conform_and_bad_text_fails_naming_column(spark, nine, workdir):
    no_end = nine.where(F.to_date("start_time") == F.lit("2024-01-31").cast("date")).drop("end_time")
    as_text = nine.where(F.to_date("start_time") != F.lit("2024-01-31").cast("date")).withColumn(
        "start_station_id", F.col("start_station_id").cast("string")
    ).withColumn("duration_minutes", F.col("duration_minutes").cast("int")).withColumn("extra", F.lit(1))
    got = lakeops.load_conformed_batches(spark, [no_end, as_text], workdir)
    assert got.count() == 9 and got.columns == TRIP_COLUMNS
    assert got.where(F.col("end_time").isNotNull()).count() == 0
    bad = as_text.withColumn("start_station_id", F.lit("twelve"))
    message = expect_failure(lambda: lakeops.load_conformed_batches(spark, [bad], workdir + "-bad"))
    assert "start_station_id" in message


def test_declared_scan_hides_extra_fills_missing_and_names_conflicting_file(spark, nine, workdir):
    rows = loads.slice_days(nine, D(2024, 1, 31), D(2024, 2, 29))
    rows.where(F.col("date") == F.lit("2024-01-31").cast("date")).drop("end_time").write.partitionBy("date", "hour").parquet(workdir)
    rows.where(F.col("date") != F.lit("2024-01-31").cast("date")).withColumn("note", F.lit("x")).write.partitionBy(
        "date", "hour"
    ).mode("append").parquet(workdir)
    scan = read_lake(spark, workdir)
    assert scan.columns == TRIP_COLUMNS and scan.count() == 9
    assert scan.where(F.col("end_time").isNotNull()).count() == 0
    bad_dir = f"{workdir}/date=2024-02-29/hour=12"
    nine.limit(1).withColumn("end_station_id", F.lit(7).cast("bigint")).write.mode("append").parquet(bad_dir)
    message = expect_failure(lambda: read_lake(spark, workdir).collect())
    assert "date=2024-02-29/hour=12" in message


def test_read_lake_days_lists_only_those_days(spark, nine, workdir):
    loads.lagged_incremental_load(spark, nine, "2024-08-18", "2024-09-16", workdir)
    assert read_lake_days(spark, workdir, [D(2024, 2, 1), D(2024, 3, 5)]).count() == 3


def test_day_reads_touch_only_those_days_files(spark, nine, workdir):
    loads.lagged_incremental_load(spark, nine, "2024-08-18", "2024-09-16", workdir)
    files = read_lake_days(spark, workdir, [D(2024, 2, 1)]).inputFiles()
    assert files and all("/date=2024-02-01/" in f for f in files)
    pruned = read_lake(spark, workdir).where(F.col("date") == F.lit("2024-02-29").cast("date"))
    assert "PartitionFilters: [isnotnull(date" in pruned._jdf.queryExecution().executedPlan().toString()


def test_salted_cap_equals_direct_cap(spark, sf001):
    from ridelake.operators.slicing import cap_per_day, with_partition_columns
    from ridelake.sources.tables import read_trips

    rows = with_partition_columns(read_trips(spark, sf001))
    direct = cap_per_day(rows, 4, salted_above=10)
    salted = cap_per_day(rows, 4, salted_above=0, salt_buckets=3)
    # Rows tied on (start_time, trip_id) at the cut may be either, so compare the ordering keys.
    keys = ["date", "start_time", "trip_id"]
    assert canonical(tuple(r) for r in direct.select(*keys).collect()) == canonical(
        tuple(r) for r in salted.select(*keys).collect()
    )


def test_counted_caps_equal_ranking(spark, sf001, nine):
    """Every day has its own cap; one more day has all its rows in one minute."""
    crowded = spark.range(900).select(
        F.col("id").cast("string").alias("trip_id"), F.expr("timestamp_ntz'2030-01-01 08:00:00' + make_dt_interval(0, 0, 0, id % 3)").alias("start_time")
    )
    trips = with_partition_columns(spark.read.parquet(f"{sf001}/trips.parquet")).unionByName(with_partition_columns(crowded))
    caps = trips.select("date").distinct().where("day(date) != 7").select("date", (F.dayofyear("date") % 9 + F.year("date") % 2000 % 30 * 10).cast("long").alias("cap"))
    caps = caps.where("cap > 0").checkpoint()
    order = Window.partitionBy("date").orderBy("start_time", F.asc_nulls_first("trip_id"))
    plain = trips.join(caps, "date").withColumn("rn", F.row_number().over(order)).where("rn <= cap")
    key = ["date", "start_time", "trip_id"]  # rows that tie in all of these may be kept either way
    assert canonical(cap_days(trips, caps).select(key).collect()) == canonical(plain.select(key).collect())


def test_resumable_load_keeps_what_a_plain_load_keeps(spark, nine, workdir):
    for root, load in ((f"{workdir}/a", loads.lagged_incremental_load), (f"{workdir}/b", loads.resumable_range_load)):
        loads.ingest_day(spark, nine, "2024-01-31", root)
        later = nine.where("start_time >= TIMESTAMP_NTZ '2024-02-01 00:00:00'")
        load(spark, later, "2024-01-31", "2024-02-01", root, lag_days=0)
    assert lake_rows(spark, f"{workdir}/a") == lake_rows(spark, f"{workdir}/b")
    assert count_by_day(spark, f"{workdir}/b") == {D(2024, 1, 31): 5, D(2024, 2, 1): 3}


def test_batches_that_share_a_day_both_arrive(spark, nine, workdir):
    day = nine.where("to_date(start_time) = DATE '2024-01-31'")
    lakeops.load_conformed_batches(spark, [day.where("trip_id = 't4'"), day.where("trip_id != 't4' OR trip_id IS NULL")], workdir)
    assert count_by_day(spark, workdir) == {D(2024, 1, 31): 5}


def test_text_rules_reject_line_breaks_and_loose_json(spark):
    from ridelake.functions.columns import is_canonical_station_text, station_number
    from ridelake.functions.conf import run_settings

    row = spark.createDataFrame([("3011\n",)], "t string").select(station_number("t"), is_canonical_station_text("t")).first()
    assert row[0] is None and row[1] is False
    texts = ['{"limit": 5} junk', '{"limit": 5}}', "{'limit': 5}", '{"limit": "300\\n"}', '{"limit": 5}', "{}"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, conf string")
    got = [r[0] for r in df.orderBy("i").select(run_settings("conf")["reason"]).collect()]
    assert got == ["malformed_conf"] * 3 + ["bad_limit", None, None]


def _with_small_parts(spark, write):
    """Run ``write`` where Spark splits and joins partitions above a few kilobytes, as it does with large ones in a large load."""
    small = {
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k", "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
        "spark.sql.shuffle.partitions": "2",
    }
    before = {k: spark.conf.get(k, None) for k in small}
    for k, v in small.items():
        spark.conf.set(k, v)
    try:
        write()
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def _many_trips(spark):
    """Made-up trips: 200 in each hour of ten days."""
    start = F.expr("TIMESTAMP_NTZ '2024-03-01 00:00:00' + make_dt_interval(0, id % 240, id % 60)")
    return spark.range(0, 48_000, 1, 8).select(F.col("id").cast("string").alias("trip_id"), start.alias("start_time"))


def test_files_do_not_multiply_when_a_load_has_many_parts(spark, workdir):
    _with_small_parts(spark, lambda: loads.lagged_incremental_load(spark, _many_trips(spark), "2024-09-17", "2024-09-26", workdir))
    files = read_lake(spark, workdir).groupBy("date", "hour").agg(F.count_distinct("_metadata.file_path").alias("files"), F.count("*").alias("n"))
    assert files.agg(F.count("*"), F.max("files"), F.sum("n")).first()[:] == (240, 1, 48_000)


def test_resumable_load_reads_its_source_as_often_with_many_steps(spark, workdir):
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    trips = _many_trips(spark).mapInArrow(counted, "trip_id string, start_time timestamp_ntz")
    times = []
    for days in (10, 2):
        before = read.value
        loads.resumable_range_load(spark, trips, "2024-09-17", "2024-09-26", f"{workdir}-{days}", days_per_step=days)
        times.append(read.value - before)
    assert times[0] == times[1] > 0
    assert lake_rows(spark, f"{workdir}-2") == lake_rows(spark, f"{workdir}-10")
