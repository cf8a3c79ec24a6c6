"""Readers for the archive tables: timetable versions and the realtime feed archive.

Each table is one Parquet dataset named ``<name>.parquet`` below an archive folder.
Reads are lazy; Catalyst prunes columns (nested fields included) and pushes filters
into the scans.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from headway.sources import schemas

TIMETABLE_TABLES = (
    "timetable_fetches", "timetable_agency", "timetable_routes", "timetable_calendar",
    "timetable_calendar_dates", "timetable_trips", "timetable_stop_times", "timetable_frequencies",
)
REALTIME_TABLES = ("feed_snapshots", "feed_entities", "feed_payloads", "stop_history")


def table_path(archive_dir: str, name: str) -> str:
    return f"{archive_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, archive_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(archive_dir, name))


class Archive:
    """Lazy handles on every table of one archive folder."""

    def __init__(self, spark: SparkSession, archive_dir: str):
        self.spark = spark
        self.dir = archive_dir

    def table(self, name: str) -> DataFrame:
        return self.spark.read.schema(schemas.TABLES[name]).parquet(table_path(self.dir, name))

    @cached_property
    def fetches(self) -> DataFrame:
        return self.table("timetable_fetches")

    @cached_property
    def agency(self) -> DataFrame:
        return self.table("timetable_agency")

    @cached_property
    def routes(self) -> DataFrame:
        return self.table("timetable_routes")

    @cached_property
    def calendar(self) -> DataFrame:
        return self.table("timetable_calendar")

    @cached_property
    def calendar_dates(self) -> DataFrame:
        return self.table("timetable_calendar_dates")

    @cached_property
    def trips(self) -> DataFrame:
        return self.table("timetable_trips")

    @cached_property
    def stop_times(self) -> DataFrame:
        return self.table("timetable_stop_times")

    @cached_property
    def frequencies(self) -> DataFrame:
        return self.table("timetable_frequencies")

    @cached_property
    def snapshots(self) -> DataFrame:
        return self.table("feed_snapshots")

    @cached_property
    def entities(self) -> DataFrame:
        return self.table("feed_entities")

    @cached_property
    def payloads(self) -> DataFrame:
        return self.table("feed_payloads")

    @cached_property
    def history(self) -> DataFrame:
        return self.table("stop_history")
