"""Golden cases: small hand-built archives with known matches, delays, restores and cancellations.

Some trip IDs, stop IDs and times are those of published test cases for this kind of
feed; the others are made up in the same shapes.
"""

from __future__ import annotations

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from archive import MiniArchive, alert, local_epoch, stop_update, trip, trip_update, vehicle
from headway.plans import jobs
from headway.sources.tables import Archive

NY = "America/New_York"
DIGEST = "ab12cd"
UPTOWN = "AFA23GEN-1092-Weekday-00_072350_1..N03R"
DOWNTOWN = "AFA23GEN-1092-Weekday-00_075150_1..S03R"
NOW = 1710953000


def rows(df, *cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


@pytest.fixture(scope="module")
def subway(spark, tmp_path_factory):
    """Route 1 on 2024-03-20 in New York, one snapshot with a trip update, a vehicle and an alert."""
    a = MiniArchive(tmp_path_factory.mktemp("subway"))
    a.version(DIGEST, NY, dt.datetime(2024, 3, 1), 1)
    a.service(DIGEST, "Weekday", "mo,tu,we,th,fr", "20240301", "20240331")
    a.trip(DIGEST, UPTOWN, "1", "Weekday", [("106N", 35, "12:52:00", "12:52:00"), ("104N", 36, "12:54:00", "12:54:00"),
                                             ("103N", 37, "12:55:30", "12:58:00"), ("101N", 38, "12:59:30", None)])
    a.trip(DIGEST, DOWNTOWN, "1", "Weekday", [("118S", 16, "12:57:00", "12:57:00"),
                                               ("119S", 17, "12:59:00", "12:59:30"), ("120S", 18, "13:01:00", None)])
    updates = [stop_update("104N", 1710953959, 1710953959), stop_update("103N", 1710954049, 1710954199),
               stop_update("101N", 1710954289, None)]
    one = trip_update("one", trip("072350_1..N03R", "1", "20240320", "01 1203+ SFT/242"), updates)
    two = vehicle("two", trip("075150_1..S03R", "1", "20240320", "01 1231+ 242/SFT"), "119S", 17, 1710953964, 1)
    three = alert("three", [trip("072350_1..N03R", "1", None), trip("075150_1..S03R", "1", None)], "Delays")
    a.snapshot("subway-1", 1, NOW, [one, two, three])
    # The timetable ID itself is an exact match; an ID prefixed with two separators matches nothing.
    a.snapshot("subway-1", 2, NOW + 30, [
        trip_update("full", trip(UPTOWN, "1", "20240320"), updates),
        trip_update("prefixed", trip("__072350_1..N03R", "1", "20240320"), updates)])
    return a.write(spark)


def test_trip_update_matches_by_suffix(spark, subway):
    got = rows(jobs.match_trip_updates(spark, subway), "snapshot_id", "entity_pos", "matched_trip_id", "method")
    assert got == [(1, 0, UPTOWN, "trip_by_suffix_stop_id"), (2, 0, UPTOWN, "trip_exact_stop_id"),
                   (2, 1, None, None)]


def test_stop_delays_and_sequences(spark, subway):
    delays = jobs.stop_delays(spark, subway).filter("snapshot_id = 1")
    assert rows(delays, "stu_pos", "arrival_delay", "departure_delay", "schedule_relationship") == [
        (0, 319, 319, 0), (1, 319, 319, 0), (2, 319, None, 0)]
    aligned = jobs.align_stop_updates(spark, subway).filter("snapshot_id = 1")
    assert rows(aligned, "stu_pos", "stop_id", "aligned_index", "stop_sequence") == [
        (0, "104N", 1, 36), (1, "103N", 2, 37), (2, "101N", 3, 38)]


def test_trip_delay_is_first_upcoming_delay(spark, subway):
    got = rows(jobs.trip_delay(spark, subway), "snapshot_id", "entity_pos", "delay", "source")
    assert got == [(1, 0, 319, "estimated"), (2, 0, 319, "estimated")]


def test_rewrite_sets_timetable_id_and_train_as_vehicle(spark, subway):
    got = rows(jobs.trip_id_rewrite(spark, subway).filter("snapshot_id = 1"),
               "entity_pos", "trip_id", "schedule_relationship", "vehicle_id")
    assert got == [(0, UPTOWN, 0, "01 1203+ SFT/242"), (1, DOWNTOWN, 0, "01 1231+ 242/SFT")]


def test_vehicle_position_matches_one_stop_event(spark, subway):
    got = rows(jobs.match_vehicle_positions(spark, subway), "entity_pos", "matched_trip_id", "method")
    assert got == [(1, DOWNTOWN, "stop_times_by_suffix_stop_id_stop_seq")]


def test_matched_feed_keeps_entities_in_order_and_alert_unchanged(spark, subway):
    feed = jobs.match_feed(spark, subway).filter("snapshot_id = 1").orderBy("entity_pos").collect()
    assert [r["id"] for r in feed] == ["one", "two", "three"]
    tu = feed[0]["trip_update"]
    assert tu["trip"]["trip_id"] == UPTOWN and tu["trip"]["schedule_relationship"] == 0
    assert tu["vehicle"]["id"] == "01 1203+ SFT/242" and tu["delay"] == 319
    assert [u["stop_sequence"] for u in tu["stop_time_update"]] == [36, 37, 38]
    assert feed[1]["vehicle"]["trip"]["trip_id"] == DOWNTOWN
    source = Archive(spark, subway).entities.filter("snapshot_id = 1 AND entity_pos = 2").first()
    assert feed[2]["alert"] == source["alert"]
    refs = rows(jobs.alert_trip_refs(spark, subway), "entity_pos", "ie_pos", "trip_id")
    assert refs == [(2, 0, "072350_1..N03R"), (2, 1, "075150_1..S03R")]


BERLIN = "Europe/Berlin"


@pytest.fixture(scope="module")
def loop_line(spark, tmp_path_factory):
    """A trip that visits the airport twice, and a second trip sharing its ID suffix."""
    a = MiniArchive(tmp_path_factory.mktemp("loop"))
    a.version("c0ffee", BERLIN, dt.datetime(2019, 5, 1), 1)
    a.service("c0ffee", "all-day", "mo,tu,we,th,fr,sa,su", "20190501", "20190531")
    a.trip("c0ffee", "c-outbound-all-day", "C", "all-day", [
        ("airport", 1, None, "19:20:00"), ("museum", 2, "19:29:30", "19:30:30"),
        ("airport", 3, "19:39:30", "19:40:30"), ("center", 4, "19:50:00", None)])
    a.trip("c0ffee", "c-downtown-all-day", "C", "all-day", [
        ("center", 1, None, "19:00:00"), ("museum", 2, "19:10:00", "19:10:30"), ("lake", 3, "19:20:00", None)])
    updates = [stop_update("airport", 1558718380, 1558718470), stop_update("museum", 1558718970),
               stop_update("airport", 1558719600, 1558719670), stop_update("center", 1558720230)]
    a.snapshot("c-line", 1, 1558718460, [
        trip_update("tu", trip("all-day", "C", "20190524"), updates),
        vehicle("vp", trip("outbound-all-day", "C", "20190524"), "airport", 3)])
    return a.write(spark)


@pytest.fixture
def no_broadcast(spark):
    """Plans joins as if every table were large."""
    limit = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(limit)
    spark.conf.set(limit, "-1")
    yield
    spark.conf.set(limit, before)


def shuffles_of(df, capsys, column: str) -> int:
    """How many shuffles of the plan carry a column."""
    df.explain("formatted")
    return sum(f"{column}#" in c for c in re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", capsys.readouterr().out))


def test_stop_updates_are_shuffled_once(spark, loop_line, no_broadcast, capsys):
    assert shuffles_of(jobs.stop_delays(spark, loop_line), capsys, "stus") == 1


def test_trip_delays_shuffle_stop_updates_before_the_versions(spark, loop_line, no_broadcast, capsys):
    delays = jobs.trip_delay(spark, loop_line)
    assert shuffles_of(delays, capsys, "stus") == 2 and shuffles_of(delays, capsys, "aligned") == 0


def test_whole_entities_are_matched_before_they_are_copied_per_version(spark, loop_line, no_broadcast, capsys):
    # The one shuffle that drops repeated rows carries the columns under other names.
    assert shuffles_of(jobs.match_feed(spark, loop_line), capsys, "alert") == 0


@pytest.mark.parametrize("job", [jobs.segment_delay_growth, jobs.stop_delays, jobs.trip_delay])
def test_stop_updates_are_aligned_once(spark, loop_line, capsys, job):
    """The loop over stop updates stands in one place of the plan, before they get a copy per version."""
    job(spark, loop_line).explain("extended")
    plan = capsys.readouterr().out.split("== Optimized Logical Plan ==")[1].split("== Physical Plan ==")[0]
    (aligning,) = [line for line in plan.splitlines() if " aggregate(" in line or "(aggregate(" in line]
    assert aligning.count("aggregate(") == 1 and "_versions" in aligning


@pytest.fixture(scope="module")
def restore_cases(spark, tmp_path_factory):
    """One stored row per case; the update is stamped 1234567."""
    a = MiniArchive(tmp_path_factory.mktemp("restore"))
    a.version(DIGEST, NY, dt.datetime(2024, 3, 1), 1)
    stamped = 1234567
    cases = {"missing": (None, -123), "empty": ("empty", -123), "newer": (1234000, 12), "older": (1234000, -123)}
    entities = []
    for name, (current, age) in cases.items():
        a.history(trip_id=name, start_date=dt.date(2024, 3, 20), stop_id="s1", observed_ts=stamped + age,
                  arrival_time=123456, arrival_delay=123, departure_time=234567, departure_delay=234)
        if current == "empty":
            u = {"stop_id": "s1", "arrival": {"time": None, "delay": None},
                 "departure": {"time": None, "delay": None}}
        else:
            u = stop_update("s1", current, current)
        entities.append(trip_update(name, trip(name, "1", "20240320"), [u], timestamp=stamped))
    a.snapshot("subway-1", 1, stamped, entities)
    return a.write(spark)


def test_restore_rule(spark, restore_cases):
    got = {r["entity_pos"]: r for r in jobs.restore_stop_events(spark, restore_cases).collect()}
    for pos in (0, 1, 2):
        r = got[pos]
        assert (r["arrival_time"], r["arrival_delay"], r["departure_time"], r["departure_delay"]) == (
            123456, None, 234567, None)
        assert r["arrival_restored"] and r["departure_restored"]
    older = got[3]
    assert (older["arrival_time"], older["departure_time"]) == (1234000, 1234000)
    assert not older["arrival_restored"] and not older["departure_restored"]


@pytest.fixture(scope="module")
def periods(spark, tmp_path_factory):
    """Route R declares a replacement period from 10:05 to 10:20 local time on 2024-03-20."""
    a = MiniArchive(tmp_path_factory.mktemp("periods"))
    a.version(DIGEST, NY, dt.datetime(2024, 3, 1), 1)
    a.service(DIGEST, "wk", "mo,tu,we,th,fr", "20240301", "20240331")
    a.trip(DIGEST, "X_r1", "R", "wk", [("A", 1, "10:00:00", "10:00:00"), ("B", 2, "10:10:00", "10:10:00")])
    a.trip(DIGEST, "X_r2", "R", "wk", [("A", 1, "09:00:00", "09:00:00"), ("B", 2, "11:00:00", "11:00:00")])
    a.trip(DIGEST, "X_r3", "R", "wk", [("A", 1, "10:15:00", "10:15:00"), ("B", 2, "10:30:00", "10:30:00")])
    a.trip(DIGEST, "X_r4", "R", "wk", [("A", 1, "10:10:00", "10:10:00")], frequency=True)
    a.trip(DIGEST, "X_r5", "R", "wk", [("A", 1, "10:12:00", "10:12:00"), ("B", 2, "10:14:00", "10:14:00")])
    a.trip(DIGEST, "X_q1", "Q", "wk", [("A", 1, "10:10:00", "10:10:00")])
    start, end = local_epoch(NY, 2024, 3, 20, 10, 5), local_epoch(NY, 2024, 3, 20, 10, 20)
    present = trip_update("r5", trip("r5", "R", "20240320"), [stop_update("A", start + 420, start + 420)])
    a.snapshot("subway-1", 1, start, [present], periods=[("R", start, end)])
    return a.write(spark)


def test_cancellations_come_first_in_order(spark, periods):
    feed = jobs.assemble_feed(spark, periods).orderBy("entity_pos").collect()
    assert [r["id"] for r in feed] == ["canceled-20240320-X_r1", "canceled-20240320-X_r3", "r5"]
    assert [r["entity_pos"] for r in feed] == [0, 1, 2]
    first = feed[0]["trip_update"]["trip"]
    assert (first["trip_id"], first["route_id"], first["start_date"], first["start_time"],
            first["schedule_relationship"]) == ("X_r1", "R", "20240320", "10:00:00", 3)
    assert feed[2]["trip_update"]["trip"]["trip_id"] == "X_r5"


def test_present_run_is_never_missing(spark, periods):
    in_period = rows(jobs.runs_in_period(spark, periods), "trip_id")
    assert in_period == [("X_r1",), ("X_r3",), ("X_r5",)]
    assert rows(jobs.missing_runs(spark, periods), "trip_id") == [("X_r1",), ("X_r3",)]


def test_guard_suppresses_a_full_limit(spark, periods):
    assert rows(jobs.cancellation_guard(spark, periods, limit=2), "n", "applied") == [(2, False)]
    assert jobs.canceled_entities(spark, periods, limit=2).count() == 0
    assert rows(jobs.cancellation_guard(spark, periods, limit=3), "n", "applied") == [(2, True)]


@pytest.fixture(scope="module")
def two_versions(spark, tmp_path_factory):
    """One timetable imported twice under different trip-ID prefixes, then downloaded unchanged."""
    a = MiniArchive(tmp_path_factory.mktemp("versions"))
    stops = [("center", 11, "18:14:00", "18:14:00"), ("lake", 13, "18:20:00", "18:21:00"),
             ("airport", 15, "18:30:00", "18:30:00")]
    for n, (digest, prefix) in enumerate((("f00f00", "FoO"), ("baa0aa", "bAr")), start=1):
        a.version(digest, BERLIN, dt.datetime(2019, 5, n), n)
        a.service(digest, "working-days", "mo,tu,we,th,fr", "20190501", "20190531")
        a.trip(digest, f"{prefix}_b-outbound-on-working-days", "B", "working-days", stops)
    a.rows["timetable_fetches"].append(dict(a.rows["timetable_fetches"][0], fetch_id=3,
                                            fetched_at=dt.datetime(2019, 5, 3)))
    t = trip("b-outbound-on-working-days", "B", "20190507")
    a.snapshot("b-line", 1, 1557245600, [
        trip_update("tu", t, [stop_update("center", None, 1557245658), stop_update("lake"),
                              stop_update("airport")]),
        vehicle("vp", t, "lake", 13)])
    return a.write(spark)


def test_each_version_gets_its_own_output(spark, two_versions):
    assert rows(jobs.feed_catalog(spark, two_versions), "feed_name", "schedule_digest") == [
        ("b-line", "baa0aa"), ("b-line", "f00f00")]
    got = rows(jobs.match_trip_updates(spark, two_versions), "schedule_digest", "matched_trip_id", "method")
    assert got == [("baa0aa", "bAr_b-outbound-on-working-days", "trip_by_suffix_stop_id"),
                   ("f00f00", "FoO_b-outbound-on-working-days", "trip_by_suffix_stop_id")]
    vp = rows(jobs.match_vehicle_positions(spark, two_versions), "schedule_digest", "method")
    assert vp == [("baa0aa", "stop_times_by_suffix_stop_id_stop_seq"),
                  ("f00f00", "stop_times_by_suffix_stop_id_stop_seq")]
    delays = jobs.stop_delays(spark, two_versions).filter("stu_pos = 0")
    assert rows(delays, "schedule_digest", "departure_delay") == [("baa0aa", 18), ("f00f00", 18)]
    actions = rows(jobs.version_changes(spark, two_versions), "fetch_id", "action")
    assert actions == [(1, "import"), (2, "import"), (3, "skip")]
