"""One made-up line over a few snapshots, with results worked out by hand."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from archive import MiniArchive, alert, local_epoch, stop_update, trip, trip_update, vehicle
from headway.plans import jobs, timetable_store

NY = "America/New_York"
BASE = local_epoch(NY, 2024, 3, 20, 10, 0)
# Version names that look like numbers.
DIGESTS = ["012345", "12e456"]
R1 = trip("r1", "R", "20240320")


def rows(df, *cols):
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=str)


def timetable(folder, digests=DIGESTS) -> MiniArchive:
    a = MiniArchive(folder)
    for n, digest in enumerate(digests, start=1):
        a.version(digest, NY, dt.datetime(2024, 3, n), n)
        a.service(digest, "wk", "mo,tu,we,th,fr", "20240301", "20240331")
        a.trip(digest, "X_r1", "R", "wk", [("A", 1, "10:00:00", "10:00:00"), ("B", 2, "10:10:00", "10:10:00"),
                                          ("C", 3, "10:20:00", None)])
    return a


@pytest.fixture(scope="module")
def line(spark, tmp_path_factory):
    a = timetable(tmp_path_factory.mktemp("line"))
    a.snapshot("f", 1, BASE - 600, [trip_update("r1", R1, [
        stop_update("A", BASE, BASE), stop_update("B", BASE + 660, BASE + 660), stop_update("C", BASE + 1230)])])
    a.snapshot("f", 2, BASE + 300, [trip_update("r1", R1, [])])
    a.snapshot("f", 3, BASE + 700, [
        trip_update("r1", R1, [stop_update("B", BASE + 690), stop_update("C", BASE + 1260)]),
        vehicle("v1", R1, "B", timestamp=BASE + 690, status=1)])
    a.snapshot("f", 4, BASE + 900, [])
    return a.write(spark)


def test_missing_stop_list_comes_from_earlier_snapshots(spark, line):
    got = rows(jobs.restore_missing_stop_list(spark, line), "snapshot_id", "stu_pos", "stop_id", "arrival_time",
               "departure_time")
    assert got == [(2, 0, "A", BASE, BASE), (2, 1, "B", BASE + 660, BASE + 660), (2, 2, "C", BASE + 1230, None)]


def test_restored_times_are_counted_per_snapshot_and_version(spark, line):
    got = rows(jobs.restore_report(spark, line), "snapshot_id", "schedule_digest", "arrivals_restored",
               "departures_restored")
    assert got == [(s, d, a, p) for s, a, p in ((1, 0, 0), (2, 3, 2), (3, 0, 1)) for d in DIGESTS]


def test_performed_stop_times_take_the_newest_report(spark, line):
    got = rows(jobs.performed_stop_times(spark, line).filter("schedule_digest = '012345'"),
               "stop_index", "stop_id", "scheduled_arrival", "actual_arrival", "arrival_delay", "departure_delay")
    assert got == [(0, "A", BASE, BASE, 0, 0), (1, "B", BASE + 600, BASE + 690, 90, 60),
                   (2, "C", BASE + 1200, BASE + 1260, 60, None)]


def test_prediction_error_by_lead_time(spark, line):
    assert rows(jobs.arrival_prediction_error(spark, line), "*") == [("f", "R", 1200, 1, -30.0, 30.0)]


def test_rejected_snapshot_keeps_the_published_output(spark, line, tmp_path):
    out = str(tmp_path / "out")
    columns = ("schedule_digest", "snapshot_id", "entity_count")
    first = rows(jobs.published_feeds(spark, line, out), *columns)
    assert first == [("012345", 3, 2), ("12e456", 3, 2)]
    later = timetable(tmp_path / "later").snapshot("f", 5, BASE + 960, []).write(spark)
    assert rows(jobs.published_feeds(spark, later, out), *columns) == first


def test_cancelled_run_with_an_endless_period(spark, tmp_path):
    a = timetable(tmp_path, DIGESTS[:1])
    a.snapshot("f", 1, BASE - 60, [trip_update("r1", R1, [stop_update("A", BASE, BASE)])])
    a.snapshot("f", 2, BASE, [alert("a", [], "Delays")], periods=[("R", BASE - 60, 9 * 10**18)])
    a.snapshot("f", 3, BASE + 60, [trip_update("r1", R1, [stop_update("B", BASE + 600)])])
    got = jobs.canceled_run_history(spark, a.write(spark)).filter("start_date = '20240320'")
    assert rows(got, "trip_id", "first_snapshot_id", "last_snapshot_id", "snapshots", "reported_before",
                "reported_after") == [("X_r1", 2, 2, 1, True, True)]


def test_timetable_store_imports_each_version_once(spark, tmp_path):
    store = str(tmp_path / "store")
    old = timetable(tmp_path / "old", DIGESTS[:1]).write(spark)
    first = rows(timetable_store.timetable_refresh(spark, old, store), "schedule_digest", "table_name", "row_count")
    assert ("012345", "timetable_stop_times", 3) in first and ("012345", "timetable_frequencies", 0) in first
    # An import that stopped before its listing was written is not visible.
    os.makedirs(f"{store}/imports/stopped/timetable_trips")
    assert rows(timetable_store.timetable_refresh(spark, old, store), "schedule_digest", "table_name",
                "row_count") == first
    assert len([f for f in os.listdir(f"{store}/listings") if f.startswith("listing=")]) == 1
    five = DIGESTS + ["aaaaaa", "bbbbbb", "cccccc"]
    new = timetable(tmp_path / "new", five).write(spark)
    names = {r[0] for r in rows(timetable_store.timetable_refresh(spark, new, store), "schedule_digest")}
    assert names == set(five[1:])
    stops = timetable_store.read_version(spark, store, "timetable_stop_times", "12e456")
    assert rows(stops, "stop_id", "arrival_sec") == [("A", 36000), ("B", 36600), ("C", 37200)]
