"""Builds small archive folders, table by table, for golden-case tests.

Every table of an archive is written, empty when a test gives no rows, with
the same columns as the archives the jobs read.
"""

from __future__ import annotations

import datetime as dt
import os
from zoneinfo import ZoneInfo

from headway.sources import schemas

WEEKDAYS = ("monday", "tuesday", "wednesday", "thursday", "friday", "saturday", "sunday")


def local_epoch(zone: str, *parts) -> int:
    """Epoch seconds of a wall-clock time in ``zone``."""
    return int(dt.datetime(*parts, tzinfo=ZoneInfo(zone)).timestamp())


class MiniArchive:
    """Rows per table, written as Parquet below ``folder`` by ``write``."""

    def __init__(self, folder: str):
        self.folder = str(folder)
        self.rows = {name: [] for name in schemas.TABLES}

    def version(self, digest: str, zone: str, fetched_at: dt.datetime, fetch_id: int, feed: str = "subway"):
        self.rows["timetable_fetches"].append(
            {"fetch_id": fetch_id, "schedule_feed_name": feed, "fetched_at": fetched_at, "http_status": 200,
             "content_sha256": digest + "0" * 58, "size_bytes": 1000})
        self.rows["timetable_agency"].append(
            {"schedule_digest": digest, "agency_id": "A", "agency_name": "Agency", "agency_timezone": zone,
             "agency_url": "https://agency.example/"})
        return self

    def service(self, digest: str, service_id: str, days: str, start: str, end: str):
        row = {"schedule_digest": digest, "service_id": service_id, "start_date": start, "end_date": end}
        row.update({d: int(d[:2] in days.split(",")) for d in WEEKDAYS})
        self.rows["timetable_calendar"].append(row)
        return self

    def trip(self, digest: str, trip_id: str, route_id: str, service_id: str, stops, frequency: bool = False):
        """``stops``: (stop_id, stop_sequence, arrival text, departure text) tuples."""
        self.rows["timetable_trips"].append(
            {"schedule_digest": digest, "trip_id": trip_id, "route_id": route_id, "service_id": service_id})
        for stop_id, seq, arr, dep in stops:
            self.rows["timetable_stop_times"].append(
                {"schedule_digest": digest, "trip_id": trip_id, "stop_id": stop_id, "stop_sequence": seq,
                 "arrival_time": arr, "departure_time": dep})
        if frequency:
            self.rows["timetable_frequencies"].append(
                {"schedule_digest": digest, "trip_id": trip_id, "start_time": "06:00:00", "end_time": "22:00:00",
                 "headway_secs": 600})
        return self

    def snapshot(self, feed: str, snapshot_id: int, feed_ts: int, entities, periods=None):
        """``entities``: entity dicts in list order; ``periods``: (route_id, start, end) tuples."""
        ext = {"version": "1.0", "periods": [
            {"route_id": r, "period": {"start": s, "end": e}} for r, s, e in (periods or [])]}
        self.rows["feed_snapshots"].append(
            {"snapshot_id": snapshot_id, "feed_name": feed, "gtfs_realtime_version": "1.0", "incrementality": 0,
             "feed_ts": feed_ts, "received_at": dt.datetime.fromtimestamp(feed_ts, dt.timezone.utc), "ext": ext})
        for pos, entity in enumerate(entities):
            self.rows["feed_entities"].append({"snapshot_id": snapshot_id, "feed_name": feed, "entity_pos": pos,
                                               **entity})
        return self

    def history(self, **row):
        self.rows["stop_history"].append(row)
        return self

    def write(self, spark) -> str:
        for name, ddl in schemas.TABLES.items():
            spark.createDataFrame(self.rows[name], ddl).write.mode("overwrite").parquet(
                os.path.join(self.folder, f"{name}.parquet"))
        return self.folder


def trip(trip_id, route_id, start_date, train_id=None, relationship=None):
    return {"trip_id": trip_id, "route_id": route_id, "start_date": start_date,
            "schedule_relationship": relationship,
            "ext": {"train_id": train_id, "is_assigned": True} if train_id else None}


def event(time=None, delay=None):
    return None if time is None and delay is None else {"time": time, "delay": delay}


def stop_update(stop_id, arrival=None, departure=None, sequence=None):
    return {"stop_id": stop_id, "stop_sequence": sequence, "arrival": event(arrival), "departure": event(departure)}


def trip_update(entity_id, trip_, updates, timestamp=None):
    return {"id": entity_id, "trip_update": {"trip": trip_, "stop_time_update": updates, "timestamp": timestamp}}


def vehicle(entity_id, trip_, stop_id=None, sequence=None, timestamp=None, status=None):
    return {"id": entity_id, "vehicle": {"trip": trip_, "stop_id": stop_id, "current_stop_sequence": sequence,
                                         "timestamp": timestamp, "current_status": status}}


def alert(entity_id, trips, text):
    return {"id": entity_id, "alert": {"informed_entity": [{"trip": t} for t in trips],
                                       "header_text": {"translation": [{"text": text, "language": "en"}]}}}
