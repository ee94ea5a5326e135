"""Curated trips, fleet reports and corrections against DuckDB statements and plain Python versions."""

from __future__ import annotations

import datetime as dt
import re
import unicodedata
from collections import Counter, defaultdict

import pytest

from ridelake.plans import curation, fleet
from ridelake.sources.tables import read_table, read_trips
from tests.helpers import canonical, trips_frame, ts


def plain_curated(trips, stations) -> dict:
    """Curated trips by id, one source row at a time."""
    owners = defaultdict(set)
    for s in stations:
        for name in (s.name, s.alternate_name):
            if name is not None:
                owners[name.strip().lower()].add(s.station_id)

    def named(name):
        found = owners.get(name.strip().lower(), ()) if name is not None else ()
        return next(iter(found)) if len(found) == 1 else None

    def rank(row):
        others = [v for k, v in row.asDict().items() if k not in ("end_time", "duration_minutes")]
        return [(v is not None, v) if v is not None else (False,) for v in (row.end_time, row.duration_minutes, *others)]

    best = {}
    for row in trips:
        key = (row.trip_id or "").strip()
        if key and row.start_time and not (row.end_time and row.end_time < row.start_time):
            if key not in best or rank(row) > rank(best[key]):
                best[key] = row
    out = {}
    for key, r in best.items():
        end = (r.end_station_id or "").strip()
        end = int(end) if re.fullmatch("[0-9]+", end) and int(end) < 2**63 else named(r.end_station_name)
        start = r.start_station_id if r.start_station_id is not None else named(r.start_station_name)
        kind = r.subscriber_type
        kind = None if kind is None else " ".join(unicodedata.normalize("NFKC", kind).lower().split())
        out[key] = (key, kind, r.bikeid, r.start_time, start, r.end_time, end, r.duration_minutes)
    return out


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def curated(spark, data_dir, request):
    folder = f"{data_dir}/{request.param}"
    return folder, plain_curated(read_trips(spark, folder).collect(), read_table(spark, folder, "stations").collect())


def test_curated_trips_and_quarantine(spark, curated, workdir):
    folder, expected = curated
    got = curation.build_curated_trips(spark, folder, workdir)
    assert canonical(tuple(r) for r in got.collect()) == canonical(expected.values())
    trips = read_trips(spark, folder)
    reasons = Counter(r.reason for r in spark.read.parquet(f"{workdir}/quarantine").collect())
    bad = [r for r in trips.collect() if not (r.trip_id or "").strip() or not r.start_time or (r.end_time and r.end_time < r.start_time)]
    assert sum(reasons.values()) == len(bad)
    assert reasons["no_id"] == sum(not (r.trip_id or "").strip() for r in bad)


def test_relocations_equal_a_walk_over_each_bike(spark, curated):
    folder, expected = curated
    last, want = {}, []
    for trip_id, _, bike, start, start_station, end, end_station, _ in sorted(expected.values(), key=lambda r: (r[3], r[0])):
        if bike is None:
            continue
        left, left_at = last.get(bike, (None, None))
        if None not in (left, start_station) and left != start_station:
            want.append((trip_id, bike, left, start_station, left_at, start))
        last[bike] = (end_station, end)
    assert canonical(tuple(r) for r in fleet.bike_relocations(spark, folder).collect()) == canonical(want)


def test_peaks_equal_a_count_at_every_moment(spark, curated):
    folder, expected = curated
    trips = [(r[3], r[5]) for r in expected.values() if r[5] is not None]
    want = []
    for day in {start.date() for start, _ in trips}:
        midnight = dt.datetime.combine(day, dt.time())
        near = [(a, b) for a, b in trips if a < midnight + dt.timedelta(days=1) and b > midnight]
        moments = {midnight} | {a for a, _ in near if a >= midnight}
        peak, at = min((-sum(a <= m < b for a, b in near), m) for m in moments)
        want.append((day, -peak, at))
    assert canonical(tuple(r) for r in fleet.peak_trips_under_way(spark, folder).collect()) == canonical(want)


def test_station_names_and_spellings_on_made_up_trips(spark):
    """Trips and stations made up for this test: white space, full-width text and shared names."""
    stations = spark.createDataFrame(
        [(1, "Dock Éast ", None), (2, "Pier", "Old Pier"), (3, "Old pier", None)],
        "station_id bigint, name string, alternate_name string",
    )
    trips = trips_frame(spark, [
        dict(trip_id=" 7 ", start_time=ts("2024-01-01 08:00"), start_station_name="dock éast", end_station_id=" 002\n",
             subscriber_type="Ｄay　 Pass "),
        dict(trip_id="8", start_time=ts("2024-01-01 08:00"), start_station_name="OLD PIER", end_station_id="Depot", end_station_name="PIER"),
    ])
    got = {r.trip_id: (r.pass_type, r.start_station_id, r.end_station_id) for r in curation.curated_trips(trips, stations).collect()}
    assert got == {"7": ("day pass", 1, 2), "8": (None, None, 2)}
