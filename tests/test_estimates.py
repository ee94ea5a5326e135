"""Approximate aggregates, sampling, graph jobs and models against brute-force or held-out checks."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from ridelake.plans import analyses, approx, graphs
from ridelake.sources.tables import read_trips


@pytest.fixture(scope="module")
def trips(spark, sf01):
    return read_trips(spark, sf01)


def test_distinct_estimates_within_five_percent(trips):
    exact = {r["date"]: r[1] for r in analyses.daily_trip_count(trips).collect()}
    est = {r["date"]: r[1] for r in approx.approx_daily_distinct_trips(trips).collect()}
    assert est.keys() == exact.keys()
    for day, n in exact.items():
        assert (est[day] == 0) if n == 0 else abs(est[day] - n) <= 0.05 * n
    bikes = trips.where(F.col("start_time").isNotNull() & F.col("bikeid").isNotNull())
    exact_b = {r[0]: r[1] for r in bikes.groupBy(F.trunc(F.to_date("start_time"), "month")).agg(F.count_distinct("bikeid")).collect()}
    est_b = {r["month_id"]: r["approx_bikes"] for r in approx.approx_monthly_distinct_bikes(trips).collect()}
    assert est_b.keys() == exact_b.keys()
    assert all(abs(est_b[m] - n) <= 0.05 * n for m, n in exact_b.items())


def test_quantiles_are_values_of_the_day_within_rank_tolerance(trips):
    values: dict = {}
    for r in trips.where(F.col("start_time").isNotNull() & F.col("duration_minutes").isNotNull()).select(
        F.to_date("start_time").alias("d"), "duration_minutes"
    ).collect():
        values.setdefault(r["d"], []).append(r["duration_minutes"])
    for row in approx.approx_duration_quantiles(trips).collect():
        v = sorted(values[row["date"]])
        n = len(v)
        for q, got in ((0.5, row["p50"]), (0.9, row["p90"]), (0.99, row["p99"])):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(v) if x == got]
            assert ranks and min(abs(k - target) for k in ranks) <= max(1, 0.01 * n)


def test_top_routes_are_the_exact_top_ten(trips):
    exact = sorted(
        ((r[2], r[0], r[1]) for r in analyses.route_counts(trips).collect()), key=lambda t: (-t[0], str(t[1]), str(t[2]))
    )
    got = approx.approx_top_routes(trips).collect()
    assert len(got) == 10
    tenth = exact[9][0]
    counts = {(s, e): c for c, s, e in exact}
    assert all(r["approx_trips"] == counts[(r["start_station_id"], r["end_station_id"])] for r in got)
    assert min(r["approx_trips"] for r in got) == tenth


def test_sample_is_reproducible_sub_multiset_at_rate(trips):
    a = approx.trip_sample_per_day(trips, 0.01, seed=5)
    b = approx.trip_sample_per_day(trips, 0.01, seed=5)
    rows_a = sorted(map(str, a.collect()))
    assert rows_a == sorted(map(str, b.collect()))
    per_day = {r["date"]: r["count"] for r in a.groupBy("date").count().collect()}
    totals = {r["d"]: r["count"] for r in trips.where("start_time is not null").groupBy(F.to_date("start_time").alias("d")).count().collect()}
    for day, m in totals.items():
        assert abs(per_day.get(day, 0) - 0.01 * m) <= 4 * math.sqrt(0.01 * m) + 2
    assert a.drop("date").exceptAll(trips.select(*a.columns[:-1])).count() == 0


def test_pagerank_and_components_match_brute_force(spark):
    # A made-up graph: a cycle, a dangling node, a self-loop, zero-padded ids and a separate pair.
    rows = [(1, "2"), (2, "3"), (3, "1"), (3, "04"), (1, "1"), (1, "2"), (7, "8"), (8, "Depot"), (None, "3")]
    trips = spark.createDataFrame(rows, "start_station_id bigint, end_station_id string")
    edges = [(1, 2, 2), (2, 3, 1), (3, 1, 1), (3, 4, 1), (1, 1, 1), (7, 8, 1)]
    nodes = sorted({a for a, _, _ in edges} | {b for _, b, _ in edges})
    ix = {v: i for i, v in enumerate(nodes)}
    n = len(nodes)
    w = np.zeros((n, n))
    for a, b, c in edges:
        w[ix[a], ix[b]] += c
    out = w.sum(1)
    r = np.full(n, 1 / n)
    while True:
        contrib = sum((r[i] * w[i] / out[i] for i in range(n) if out[i] > 0), np.zeros(n))
        new = (1 - 0.85) / n + 0.85 * (contrib + r[out == 0].sum() / n)
        change, r = np.abs(new - r).sum(), new
        if change < 1e-10:
            break
    got = {row["station_id"]: row["rank"] for row in graphs.station_pagerank(trips).collect()}
    assert set(got) == set(nodes)
    assert max(abs(got[v] - r[ix[v]]) for v in nodes) < 1e-9
    assert abs(sum(got.values()) - 1) < 1e-9
    comps = {row["station_id"]: row["component_id"] for row in graphs.route_graph_components(trips).collect()}
    assert comps == {1: 1, 2: 1, 3: 1, 4: 1, 7: 7, 8: 7}


def _cut(trips, days):
    last = trips.agg(F.max(F.to_date("start_time"))).first()[0]
    import datetime as dt

    return last - dt.timedelta(days=days - 1)


def test_sample_does_not_depend_on_how_files_are_split(spark, trips):
    split = "spark.sql.files.maxPartitionBytes"
    before, samples = spark.conf.get(split), []
    try:
        for size in ("64m", "100k"):
            spark.conf.set(split, size)
            samples.append(sorted(map(str, approx.trip_sample_per_day(trips, 0.05).collect())))
    finally:
        spark.conf.set(split, before)
    assert samples[0] and samples[0] == samples[1]


def test_days_in_files_of_one_name_are_sampled_independently(spark, trips, workdir):
    day = F.expr("timestamp_ntz '2024-01-01' + make_interval(0, 0, 0, int(monotonically_increasing_id() % 20))")
    rows = trips.limit(10_000).coalesce(1).withColumn("start_time", day)
    rows.withColumn("date", F.to_date("start_time")).write.partitionBy("date").parquet(f"{workdir}/days")
    days = spark.read.parquet(f"{workdir}/days")
    assert days.select(F.element_at(F.split("_metadata.file_path", "/"), -1)).distinct().count() == 1
    kept = [r["count"] for r in approx.trip_sample_per_day(days, 0.05).groupBy("date").count().collect()]
    assert len(kept) == 20 and len(set(kept)) > 3
