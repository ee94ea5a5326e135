"""Validation findings and catalog registration on small made-up lakes."""

from __future__ import annotations

import datetime as dt
import uuid

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from ridelake.plans import lakeops, loads
from ridelake.sources import catalog, validation
from ridelake.sources.lake import read_lake
from tests.helpers import NINE_ROWS, expect_failure, trips_frame


@pytest.fixture(scope="module")
def nine(spark):
    return trips_frame(spark, NINE_ROWS)


def _name():
    return f"default.t_{uuid.uuid4().hex[:8]}"


def _write_text(spark, path, text):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    out = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(p, True)
    out.write(bytearray(text.encode()))
    out.close()


def findings(spark, root):
    return sorted((r["path"].split("/")[0] + "/" + r["path"].split("/")[1], r["kind"], r["detail"])
                  for r in validation.validate_lake(spark, root).collect())


def test_clean_lake_has_no_findings(spark, nine, workdir):
    loads.lagged_incremental_load(spark, nine, "2024-08-18", "2024-09-16", workdir)
    assert validation.validate_lake(spark, workdir).count() == 0


def test_every_damage_is_reported_with_its_file(spark, nine, workdir):
    loads.lagged_incremental_load(spark, nine, "2024-08-18", "2024-09-16", workdir)
    # Deliberately corrupted file and a stray note, made up for this test.
    _write_text(spark, f"{workdir}/date=2024-01-31/hour=00/part-99999-broken.c000.snappy.parquet", "not parquet")
    _write_text(spark, f"{workdir}/date=2024-01-31/hour=07/notes.txt", "operator note")
    rows = read_lake(spark, workdir)
    feb = rows.where(F.col("date") == F.lit("2024-02-01").cast("date")).select(*rows.columns[:10]).checkpoint()
    feb.where(F.col("trip_id") == "t5").drop("end_time").write.mode("overwrite").parquet(f"{workdir}/date=2024-02-01/hour=00")
    feb.where(F.col("trip_id").isNull()).withColumn("end_station_id", F.lit(3).cast("bigint")).write.mode(
        "overwrite"
    ).parquet(f"{workdir}/date=2024-02-01/hour=09")
    feb.where(F.col("trip_id") == "t6").write.mode("append").parquet(f"{workdir}/date=2024-02-29/hour=12")
    got = findings(spark, workdir)
    assert ("date=2024-01-31/hour=00", "unreadable", 0) in got
    assert ("date=2024-01-31/hour=07", "stray_file", 0) in got
    assert ("date=2024-02-01/hour=00", "missing_column", 0) in got
    assert ("date=2024-02-01/hour=09", "type_conflict", 0) in got
    assert ("date=2024-02-29/hour=12", "misplaced_rows", 1) in got
    assert {(d, k) for d, k, _ in got} == {
        ("date=2024-01-31/hour=00", "unreadable"),
        ("date=2024-01-31/hour=07", "stray_file"),
        ("date=2024-02-01/hour=00", "missing_column"),
        ("date=2024-02-01/hour=09", "type_conflict"),
        ("date=2024-02-29/hour=12", "misplaced_rows"),
    }
    name = _name()
    message = expect_failure(lambda: lakeops.register_lake_table(spark, name, workdir))
    assert "date=2024-01-31/hour=00" in message and "date=2024-02-01/hour=09" in message
    assert not spark.catalog.tableExists(name)


@pytest.mark.parametrize("place", ["", "/date=2024-01-31", "/date=2024-01-31/hour=07"])
def test_strays_stop_neither_registration_nor_queries(spark, nine, workdir, place):
    loads.lagged_incremental_load(spark, nine, "2024-08-18", "2024-09-16", workdir)
    for stray in ("notes.txt", "DONE", "part-00000.parquet.bak"):
        _write_text(spark, f"{workdir}{place}/{stray}", "checked by hand")
    name = _name()
    rows = read_lake(spark, workdir).count()
    assert lakeops.register_lake_table(spark, name, workdir).first()["num_rows"] == rows
    counts = {r["date"]: r["trip_rows"] for r in lakeops.registered_day_counts(spark, name, workdir).collect()}
    assert counts == {r["date"]: r["count"] for r in read_lake(spark, workdir).groupBy("date").count().collect()}
    assert catalog.table_stats(spark, name).first()["num_rows"] == rows


def test_register_create_then_update_sees_new_and_replaced_days(spark, nine, workdir):
    name = _name()
    loads.ingest_day(spark, nine, "2024-01-31", workdir)
    first = lakeops.register_lake_table(spark, name, workdir).first()
    assert (first["action"], first["num_rows"]) == ("create", 5) and first["num_bytes"] > 0
    assert spark.table(name).select("hour").distinct().count() == 3
    loads.ingest_day(spark, nine, "2024-02-01", workdir)
    loads.ingest_day(spark, nine.where(F.col("trip_id").isNull() | (F.col("trip_id") != "t4")), "2024-01-31", workdir)
    second = lakeops.register_lake_table(spark, name, workdir).first()
    assert (second["action"], second["num_rows"]) == ("update", 7)
    assert spark.table(name).count() == 7
    stats = catalog.table_stats(spark, name).first()
    assert (stats["table_name"], stats["num_rows"]) == (name, 7) and stats["num_bytes"] == second["num_bytes"]


def test_dry_run_changes_nothing(spark, nine, workdir):
    name = _name()
    loads.ingest_day(spark, nine, "2024-01-31", workdir)
    dry = lakeops.register_dry_run(spark, name, workdir).first()
    assert (dry["action"], dry["num_rows"]) == ("create", 5)
    assert not spark.catalog.tableExists(name)
    lakeops.register_lake_table(spark, name, workdir).collect()
    again = lakeops.register_dry_run(spark, name, workdir)
    assert again.columns == ["table_name", "action", "num_rows", "num_bytes"]
    assert again.first()["action"] == "update"


def test_managed_table_of_same_name_is_refused(spark, nine, workdir):
    name = _name()
    spark.createDataFrame([(1,)], "x int").write.saveAsTable(name)
    loads.ingest_day(spark, nine, "2024-01-31", workdir)
    message = expect_failure(lambda: lakeops.register_lake_table(spark, name, workdir))
    assert "managed" in message.lower()
    assert spark.table(name).count() == 1


def test_compaction_keeps_rows_and_leaves_one_file(spark, nine, workdir):
    from ridelake.operators.slicing import with_partition_columns

    rows = with_partition_columns(nine)
    for _ in range(3):
        rows.write.partitionBy("date", "hour").mode("append").parquet(workdir)
    before = sorted(tuple(r) for r in lakeops.partition_counts(spark, workdir).collect())
    got = sorted(tuple(r) for r in lakeops.compact(spark, workdir, max_files=1).collect())
    assert [(d, h, n) for d, h, n, _ in got] == before
    assert {f for *_, f in got} == {1}


def test_inventory_lists_parquet_files_only(spark, nine, workdir):
    loads.ingest_day(spark, nine, "2024-01-31", workdir)
    _write_text(spark, f"{workdir}/README.txt", "made-up note for this test")
    inv = lakeops.file_inventory(spark, workdir).collect()
    assert len(inv) == 3 and sum(r["rows"] for r in inv) == 5
    assert all(r["path"].endswith(".parquet") and r["length"] > 0 for r in inv)
    assert sorted(r["hour"] for r in inv) == ["00", "07", "23"]


def test_reconciliation_statuses(spark, nine, workdir):
    loads.ingest_day(spark, nine, "2024-01-31", workdir)
    loads.ingest_day(spark, nine, "2024-02-29", workdir)
    from ridelake.operators.slicing import with_partition_columns

    extra = with_partition_columns(nine).where(F.col("date") == F.lit("2024-02-29").cast("date"))
    extra.write.partitionBy("date", "hour").mode("append").parquet(workdir)
    got = {r["date"].isoformat(): r["status"] for r in lakeops.reconcile_with_source(spark, nine, workdir).collect()}
    assert got == {"2024-01-31": "match", "2024-02-01": "missing", "2024-02-29": "extra"}


def test_update_adds_missing_declared_columns_in_place(spark, nine, workdir):
    name = _name()
    loads.ingest_day(spark, nine, "2024-01-31", workdir)
    short = [f for f in catalog.TRIP_SCHEMA.fields if f.name not in ("end_station_name", "duration_minutes")]
    ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in short)
    spark.sql(f"CREATE TABLE {catalog.quote_name(name)} ({ddl}) USING parquet PARTITIONED BY (`date`, `hour`) LOCATION '{workdir}'")
    assert catalog.create_or_update_table(spark, name, workdir) == "update"
    assert spark.table(name).columns == [f.name for f in catalog.TRIP_SCHEMA.fields]
    assert spark.table(name).where("duration_minutes = 60").count() == 1


def test_validation_since_a_time_checks_only_newer_files(spark, nine, workdir):
    import time

    loads.ingest_day(spark, nine, "2024-01-31", workdir)
    # A made-up broken file written before the cut-off, then a newer stray note.
    _write_text(spark, f"{workdir}/date=2024-01-31/hour=00/part-99999-old.c000.snappy.parquet", "not parquet")
    time.sleep(2)
    cut = dt.datetime.now(dt.timezone.utc)
    time.sleep(2)
    _write_text(spark, f"{workdir}/date=2024-01-31/hour=07/notes.txt", "made-up note")
    recent = {(r["kind"]) for r in validation.validate_lake(spark, workdir, modified_after=cut).collect()}
    assert recent == {"stray_file"}
    assert "unreadable" in {r["kind"] for r in validation.validate_lake(spark, workdir).collect()}


def test_registration_follows_replaced_days_and_skips_other_files(spark, nine, workdir):
    name = _name()
    loads.ingest_day(spark, nine, "2024-01-31", workdir)
    _write_text(spark, f"{workdir}/date=2024-01-31/hour=07/notes.txt", "made-up note for this test")
    _write_text(spark, f"{workdir}/README.txt", "made-up note for this test")
    _write_text(spark, f"{workdir}/docs/notes.txt", "made-up note for this test")
    assert lakeops.register_lake_table(spark, name, workdir).first()["num_rows"] == 5
    loads.ingest_day(spark, nine, "2024-02-01", workdir)
    loads.ingest_day(spark, nine.where(F.col("trip_id").isNull() | (F.col("trip_id") != "t4")), "2024-01-31", workdir)
    summary = lakeops.register_lake_table(spark, name, workdir).first()
    assert (summary["action"], summary["num_rows"]) == ("update", 7)
    assert spark.table(name).where("date = DATE '2024-01-31' AND hour = '07'").count() > 0
    assert catalog.table_stats(spark, name).first()["num_rows"] == 7


def test_all_damaged_files_are_named(spark, workdir):
    for i in range(60):  # made-up files that are not Parquet
        _write_text(spark, f"{workdir}/date=2024-01-31/hour=00/part-{i:05d}.parquet", "damaged")
    with pytest.raises(validation.LakeValidationError) as error:
        validation.raise_on_blocking(validation.validate_lake(spark, workdir))
    assert all(f"part-{i:05d}.parquet" in str(error.value) for i in range(60))


def test_unknown_file_systems_fail_instead_of_condemning_files():
    import pyarrow as pa

    with pytest.raises((pa.ArrowInvalid, pa.ArrowNotImplementedError)):
        validation._open_file("nosuchscheme://bucket/part-0.parquet")


def test_loaded_days_alone_are_analysed(spark, nine, workdir):
    loads.ingest_day(spark, nine, "2024-01-31", workdir)
    rest = nine.where("start_time >= TIMESTAMP_NTZ '2024-02-01 00:00:00'")
    got = lakeops.ingest_register_analyze(spark, rest, "2024-01-31", "2024-02-01", workdir, _name(), lag_days=0)
    assert [str(r["date"]) for r in got.select("date").collect()] == ["2024-02-01"]


def test_row_groups_are_read_only_where_statistics_prove_nothing(tmp_path):
    hour = dt.datetime(2024, 2, 29, 7)
    fits = [hour, hour + dt.timedelta(minutes=59, seconds=59, microseconds=999_999)]
    groups = [fits, [hour + dt.timedelta(hours=1), *fits], [None, *fits], [hour - dt.timedelta(microseconds=1)], fits]

    def count(groups, at, unit="us", **options):
        schema = pa.schema([("trip_id", pa.string()), ("start_time", pa.timestamp(unit))])
        path = tmp_path / "part.parquet"
        with pq.ParquetWriter(path, schema, **options) as writer:
            for starts in groups:
                writer.write_table(pa.table([pa.array(["t"] * len(starts)), pa.array(starts, schema.field(1).type, safe=False)], schema=schema))
        return validation.count_misplaced(pq.ParquetFile(path), at)

    assert count(groups, hour) == (3, 3)
    assert count([fits] * 4, hour) == count([fits] * 4, hour, unit="ms") == (0, 0)
    assert count(groups, hour, write_statistics=False) == (3, 5)
    assert count(groups, None) == (sum(map(len, groups)), 0)
    assert count([], hour) == (0, 0)
