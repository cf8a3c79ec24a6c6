"""Reports over one small made-up archive, with results worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from archive import MiniArchive, alert, local_epoch, stop_update, trip, trip_update, vehicle
from headway.plans import jobs

NY = "America/New_York"
BASE = local_epoch(NY, 2024, 3, 20, 10, 0)
DAY = dt.date(2024, 3, 20)
OLD, NEW = "aaaaaa", "bbbbbb"


def rows(df, *cols):
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=str)


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    """Two versions. r1 leaves at 10:00 (10:01 in the newer one), r2 at 11:00; the newer one has r3 and a twin of r1.

    Route R declares a replacement period around r2 in the second snapshot, where only r1 runs.
    """
    a = MiniArchive(tmp_path_factory.mktemp("reports"))
    for n, digest in enumerate((OLD, NEW), start=1):
        a.version(digest, NY, dt.datetime(2024, 3, n), n)
        a.service(digest, "wk", "we", "20240320", "20240320")
        first = f"10:0{n - 1}:00"
        a.trip(digest, f"{digest}_r1", "R", "wk", [("A", 1, None, first), ("B", 5, "10:10:00", "10:10:00"), ("C", 9, "10:20:00", None)])
        a.trip(digest, f"{digest}_r2", "R", "wk", [("A", 1, None, "11:00:00"), ("B", 2, "11:10:00", None)])
    a.trip(NEW, "x_r1", "R", "wk", [("B", 1, "12:00:00", "12:00:00"), ("C", 2, "12:10:00", None)])
    a.trip(NEW, f"{NEW}_r3", "R", "wk", [("A", 1, None, "26:30:00"), ("C", 2, "26:40:00", None)])
    r1, lost = trip("r1", "R", "20240320"), trip("lost", "R", "20240320")
    a.snapshot("f", 1, BASE - 60, [
        trip_update("1", r1, [stop_update("A", None, BASE + 120), stop_update("B", BASE + 780, BASE + 1020), stop_update("C", BASE + 1260)]),
        trip_update("2", lost, [stop_update("A", None, BASE)]), vehicle("3", r1, "B")])
    a.snapshot("f", 2, BASE + 600, [trip_update("1", r1, [stop_update("B", BASE + 600, BASE + 600), stop_update("Z", BASE)]),
                                    trip_update("2", lost, [])], periods=[("R", BASE + 3600, BASE + 4500)])
    a.history(trip_id="r1", start_date=DAY, stop_id="A", observed_ts=BASE, arrival_time=BASE)
    a.history(trip_id="r1", start_date=DAY, stop_id="B", observed_ts=BASE - 10801, arrival_time=BASE)
    a.history(trip_id="r1", start_date=DAY, stop_id="C", observed_ts=BASE - 10800, arrival_time=BASE)
    return a.write(spark)


# In the older version r1 leaves A 120 s and B 420 s late, and by the second snapshot B on time. In the newer one it leaves
# A 60 s late; there the second snapshot begins at B, where the twin of 12:00 starts, so it counts as 6,600 s early.
EXPECTED = {
    "delay_by_route_hour": [(OLD, "R", 10, 3, 180.0, 420), (NEW, "R", 10, 2, 240.0, 420), (NEW, "R", 12, 1, -6600.0, -6600)],
    "stop_delay_quantiles": [(OLD, "A", 1, 120, 120), (OLD, "B", 2, 0, 420), (NEW, "A", 1, 60, 60), (NEW, "B", 2, -6600, 420)],
    "distinct_trains_approx": [("f", "R", "20240320", 2)],
    "on_time_share": [(OLD, "R", DAY, 3, 2, 2 / 3), (NEW, "R", DAY, 3, 1, 1 / 3)],
    "run_coverage": [(OLD, "R", DAY, 2, 1, 0.5), (NEW, "R", DAY, 4, 2, 0.5)],
    "unmatched_trip_ids_top": [(OLD, 1, "R", "lost", 2), (NEW, 1, "R", "lost", 2)],
    "segment_delay_growth": [(OLD, "R", "A", "B", 1, 60.0), (OLD, "R", "B", "C", 1, -360.0),
                             (NEW, "R", "A", "B", 1, 120.0), (NEW, "R", "B", "C", 1, -360.0)],
    "suffix_ambiguity": [(NEW, "R", "r1", 2, [f"{NEW}_r1", "x_r1"])],
    # The vehicle at B fits both r1 and its twin in the newer version and stays unmatched there.
    "present_trip_ids": [("f", 1, OLD, f"{OLD}_r1"), ("f", 1, OLD, "lost"), ("f", 1, NEW, f"{NEW}_r1"), ("f", 1, NEW, "lost"),
                         ("f", 1, NEW, "r1"), ("f", 2, OLD, f"{OLD}_r1"), ("f", 2, OLD, "lost"), ("f", 2, NEW, "lost"),
                         ("f", 2, NEW, "x_r1")],
    "cancellations_by_route": [("f", 2, OLD, "R", 1), ("f", 2, NEW, "R", 1)],
    "expired_count": [(1,)],
    "match_stats": [(d, "R", *r) for d, *r in [
        (OLD, "trip_update", "trip_by_suffix_stop_id", 2, 1), (OLD, "trip_update", "trip_exact_stop_id", 0, 3),
        (OLD, "vehicle", "stop_times_by_suffix_stop_id", 1, 0), (OLD, "vehicle", "stop_times_exact_stop_id", 0, 1),
        (NEW, "trip_update", "trip_by_suffix_stop_id", 2, 1), (NEW, "trip_update", "trip_exact_stop_id", 0, 3),
        (NEW, "vehicle", "stop_times_by_suffix_stop_id", 0, 1), (NEW, "vehicle", "stop_times_exact_stop_id", 0, 1)]],
    "stop_match_stats": [(OLD, "R", 4, 1), (NEW, "R", 4, 1)],
    "version_diff_trips": [(NEW, OLD, "r1", "retimed"), (NEW, OLD, "r3", "added")],
    "version_fanout": [("f", s, p, d, str(p + 1)) for s, p in ((1, 0), (1, 1), (1, 2), (2, 0), (2, 1)) for d in (OLD, NEW)],
    "latest_feed": [("f", OLD, 2, BASE + 600, 2), ("f", NEW, 2, BASE + 600, 2)],
}


@pytest.mark.parametrize("name", EXPECTED)
def test_report(spark, archive, name):
    assert rows(getattr(jobs, name)(spark, archive), "*") == sorted(EXPECTED[name], key=str)


def test_waits_come_from_the_gaps_between_departures(spark, tmp_path):
    """Planned every 10 minutes; the second of three trains is 8 minutes late, so the gaps are 18 and 2 minutes."""
    a = MiniArchive(tmp_path).version(OLD, NY, dt.datetime(2024, 3, 1), 1).service(OLD, "wk", "we", "20240320", "20240320")
    for n, late in enumerate((0, 480, 0)):
        a.trip(OLD, f"X_{n}", "R", "wk", [("A", 1, None, f"10:{n}0:00"), ("B", 2, f"10:{n}5:00", f"10:{n}5:00")])
        a.snapshot("f", n, BASE + n, [trip_update("1", trip(str(n), "R", "20240320"), [
            stop_update("A", None, BASE + 600 * n + late), stop_update("B", BASE + 900, BASE + 900)])])
    a.trip(OLD, "X_unseen", "R", "wk", [("A", 1, None, "10:30:00"), ("B", 2, "10:35:00", None)])
    # Four planned departures, gaps of 600 s each; the last stop B does not count.
    assert rows(jobs.waiting_times(spark, a.write(spark)), "*") == [
        (OLD, "R", DAY, "A", 4, 3, 300.0, (1080**2 + 120**2) / 2400, (1080**2 + 120**2) / 2400 - 300)]


def test_announcements_last_while_snapshots_carry_them(spark, tmp_path):
    def said(text, *routes):
        return alert("a", [trip("t", r, None) for r in routes], text)

    a = MiniArchive(tmp_path)
    a.snapshot("f", 1, BASE, [said("Delays", "R", "Q"), said("Works"), said("Delays", "")])
    a.snapshot("f", 2, BASE + 30, [said("Works"), said("Delays", "B")])
    a.snapshot("f", 3, BASE + 60, [])  # rejected, so it ends nothing
    a.snapshot("f", 5, BASE + 90, [said("Delays", "R")])
    a.snapshot("f", 8, BASE + 120, [{"id": "x", "alert": {"cause": 1}}, said("Works")])
    a.snapshot("g", 2, BASE, [said("Works")])
    assert rows(jobs.alert_history(spark, a.write(spark)), "*") == sorted([
        ("f", 1, 0, 5, BASE, BASE + 90, 3, ["Delays"], ["B", "Q", "R"]), ("f", 1, 1, 2, BASE, BASE + 30, 2, ["Works"], []),
        ("f", 8, 0, 8, BASE + 120, BASE + 120, 1, [], []), ("f", 8, 1, 8, BASE + 120, BASE + 120, 1, ["Works"], []),
        ("g", 2, 0, 2, BASE, BASE, 1, ["Works"], [])], key=str)


def test_stops_of_a_run_in_order(spark, archive):
    runs = {(r.schedule_digest, r.trip_id): [tuple(s) for s in r.stops] for r in jobs.matched_trip_stops(spark, archive).collect()}
    assert len(runs) == 6
    assert runs[NEW, f"{NEW}_r1"] == [(0, "A", 1, None, BASE + 60), (1, "B", 5, BASE + 600, BASE + 600), (2, "C", 9, BASE + 1200, None)]
    assert runs[NEW, f"{NEW}_r3"][0][4] == BASE + 59400  # 26:30 is half past two the next morning


def test_broken_timetable_rows_are_named(spark, tmp_path):
    a = MiniArchive(tmp_path).version(OLD, NY, dt.datetime(2024, 3, 1), 1).service(OLD, "wk", "we", "20240320", "20240320")
    a.rows["timetable_routes"].append({"schedule_digest": OLD, "route_id": "R"})
    a.trip(OLD, "good", "R", "wk", [("A", 1, None, " 9:00:00 "), ("B", 2, "09:10:00", "09:10:00"), ("C", 3, None, None)])
    a.trip(OLD, "lost", "Q", "no", [("A", 1, None, "09:60:00")])
    a.trip(OLD, "back", "R", "wk", [("A", 1, "09:05:00", "09:04:00"), ("B", 2, "09:03:00", None)])
    a.rows["timetable_stop_times"].append({"schedule_digest": OLD, "trip_id": "none", "stop_id": "A", "stop_sequence": 1})
    assert rows(jobs.timetable_validation(spark, a.write(spark)), "row_key", "reason") == [
        ("back#1", "departure_before_arrival"), ("back#2", "time_goes_back"), ("lost#1", "bad_time"),
        ("lost", "unknown_route"), ("lost", "unknown_service"), ("none#1", "unknown_trip")]
