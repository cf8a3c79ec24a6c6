"""Timetable operators: typed stop times, service days, dated stop events and run summaries.

Every key includes ``schedule_digest``, so versions never mix. Stop times are the
large table; calendars, agencies and frequencies are small per version. Joins of
stop times to dates use (digest, service_id) keys and let adaptive execution pick
a broadcast only when the measured side is small.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from headway.functions.gtfs import (format_day_time, gtfs_seconds, parse_yyyymmdd,
                                    service_day_origin, trimmed)

WEEKDAYS = ("sunday", "monday", "tuesday", "wednesday", "thursday", "friday", "saturday")


def _as_date(value):
    if value is None or isinstance(value, dt.date):
        return value
    text = str(value).replace("-", "")
    return dt.date(int(text[:4]), int(text[4:6]), int(text[6:8]))


def with_seconds(stop_times: DataFrame) -> DataFrame:
    """Adds ``arrival_sec`` and ``departure_sec`` parsed from the stop time text."""
    return (stop_times
            .withColumn("arrival_sec", gtfs_seconds("arrival_time"))
            .withColumn("departure_sec", gtfs_seconds("departure_time")))


def stop_index(stop_times: DataFrame) -> DataFrame:
    """Numbers each trip's stops from 0 by ``stop_sequence``, per version.

    The window is partitioned by (version, trip), so no partition is larger than
    one trip's stop list.
    """
    w = Window.partitionBy("schedule_digest", "trip_id").orderBy("stop_sequence")
    return stop_times.withColumn("stop_index", (F.row_number().over(w) - 1).cast("int"))


def frequency_trips(frequencies: DataFrame) -> DataFrame:
    """Distinct (digest, trip_id) of frequency-based trips."""
    return frequencies.select("schedule_digest", "trip_id").distinct().withColumn("is_frequency", F.lit(True))


def schedule_import(trips: DataFrame, stop_times: DataFrame, frequencies: DataFrame) -> DataFrame:
    """Typed stop-time rows per version, with the trip's route and service, ready for expansion.

    Stop times of unknown trips are dropped. ``is_frequency`` marks trips listed
    in that version's frequencies.
    """
    typed = stop_index(with_seconds(stop_times))
    return (typed
            .join(trips.select("schedule_digest", "trip_id", "route_id", "service_id"),
                  ["schedule_digest", "trip_id"])
            .join(frequency_trips(frequencies), ["schedule_digest", "trip_id"], "left")
            .select("schedule_digest", "trip_id", "route_id", "service_id", "stop_id", "stop_sequence",
                    "stop_index", "arrival_sec", "departure_sec",
                    F.coalesce("is_frequency", F.lit(False)).alias("is_frequency")))


def service_days(calendar: DataFrame, calendar_dates: DataFrame, from_date=None, to_date=None) -> DataFrame:
    """The dates each service of each version runs, optionally within [from_date, to_date].

    Weekly patterns are expanded with ``sequence`` over each calendar row's range;
    ``calendar_dates`` adds (type 1) or removes (type 2) single dates, and a
    removal wins. Dates are plain calendar dates.
    """
    lo, hi = _as_date(from_date), _as_date(to_date)
    cal = (calendar.dropDuplicates(["schedule_digest", "service_id"])
           .withColumn("_start", parse_yyyymmdd("start_date"))
           .withColumn("_end", parse_yyyymmdd("end_date")))
    if lo is not None:
        cal = cal.withColumn("_start", F.greatest("_start", F.lit(lo)))
    if hi is not None:
        cal = cal.withColumn("_end", F.least("_end", F.lit(hi)))
    flags = F.array(*[F.col(d) for d in WEEKDAYS])
    weekly = (cal.filter(F.col("_start") <= F.col("_end"))
              .select("schedule_digest", "service_id", flags.alias("_flags"),
                      F.explode(F.sequence("_start", "_end")).alias("service_date"))
              .filter(F.element_at("_flags", F.dayofweek("service_date")) == 1)
              .select("schedule_digest", "service_id", "service_date"))
    exceptions = calendar_dates.select("schedule_digest", "service_id",
                                       parse_yyyymmdd("date").alias("service_date"), "exception_type")
    exceptions = exceptions.filter(F.col("service_date").isNotNull())
    if lo is not None:
        exceptions = exceptions.filter(F.col("service_date") >= F.lit(lo))
    if hi is not None:
        exceptions = exceptions.filter(F.col("service_date") <= F.lit(hi))
    added = exceptions.filter(F.col("exception_type") == 1).select("schedule_digest", "service_id", "service_date")
    removed = exceptions.filter(F.col("exception_type") == 2).select("schedule_digest", "service_id", "service_date")
    return (weekly.unionByName(added).distinct()
            .join(removed, ["schedule_digest", "service_id", "service_date"], "left_anti"))


def version_timezones(agency: DataFrame) -> DataFrame:
    """One time zone per version (the smallest name if a version lists several agencies)."""
    return agency.groupBy("schedule_digest").agg(F.min("agency_timezone").alias("agency_timezone"))


def service_day_origins(days: DataFrame, agency: DataFrame) -> DataFrame:
    """Adds ``origin``: epoch seconds of local noon minus 12 h of each service date."""
    return (days.join(version_timezones(agency), "schedule_digest")
            .withColumn("origin", service_day_origin("service_date", "agency_timezone")))


def timetabled_runs(trips: DataFrame, days: DataFrame, frequencies: DataFrame) -> DataFrame:
    """Runs (version, trip, date) of trips that are not frequency-based."""
    plain = trips.join(frequency_trips(frequencies).drop("is_frequency"), ["schedule_digest", "trip_id"], "left_anti")
    return (plain.select("schedule_digest", "trip_id", "route_id", "service_id")
            .join(days, ["schedule_digest", "service_id"])
            .select("schedule_digest", "trip_id", "service_date", "route_id"))


def scheduled_stop_events(trips: DataFrame, stop_times: DataFrame, days: DataFrame, agency: DataFrame,
                          frequencies: DataFrame) -> DataFrame:
    """Every stop visit of every run, with absolute arrival and departure instants.

    The instant is the service day's origin plus the stop time; a missing time
    stays null. Stop times are joined to the (small) dated service list by
    (digest, service_id), so the expansion is one equi-join.
    """
    rows = schedule_import(trips, stop_times, frequencies)
    origins = service_day_origins(days, agency).select("schedule_digest", "service_id", "service_date", "origin")
    return (rows.join(origins, ["schedule_digest", "service_id"])
            .select("schedule_digest", "service_date", "route_id", "trip_id", "stop_id", "stop_sequence",
                    "stop_index",
                    (F.col("origin") + F.col("arrival_sec")).alias("t_arrival"),
                    (F.col("origin") + F.col("departure_sec")).alias("t_departure"),
                    "is_frequency"))


def trip_stop_lists(stop_times: DataFrame) -> DataFrame:
    """One row per (digest, trip) with its stops in ``stop_index`` order, as seconds.

    The list is the unit the alignment operators work on; it is as large as one
    trip, never larger.
    """
    indexed = stop_index(with_seconds(stop_times))
    return (indexed.groupBy("schedule_digest", "trip_id")
            .agg(F.array_sort(F.collect_list(F.struct(
                "stop_index", "stop_id", "stop_sequence", "arrival_sec", "departure_sec"))).alias("stops")))


def matched_trip_stops(trips: DataFrame, stop_times: DataFrame, days: DataFrame, agency: DataFrame) -> DataFrame:
    """One row per run with all its stops as an ordered list of absolute instants."""
    origins = service_day_origins(days, agency).select("schedule_digest", "service_id", "service_date", "origin")
    runs = trips.select("schedule_digest", "trip_id", "service_id").join(origins, ["schedule_digest", "service_id"])
    return (runs.join(trip_stop_lists(stop_times), ["schedule_digest", "trip_id"])
            .select("schedule_digest", "trip_id", "service_date",
                    F.transform("stops", lambda s: F.struct(
                        s["stop_index"].alias("stop_index"), s["stop_id"].alias("stop_id"),
                        s["stop_sequence"].alias("stop_sequence"),
                        (F.col("origin") + s["arrival_sec"]).alias("t_arrival"),
                        (F.col("origin") + s["departure_sec"]).alias("t_departure"))).alias("stops")))


def run_start_time(stop_times: DataFrame, wrap: bool = True) -> DataFrame:
    """Each trip's start time of day: the departure at its first stop, as ``HH:MM:SS``.

    With ``wrap`` the time is taken modulo 24 hours. A missing first departure
    gives null, never a later stop's time.
    """
    first = (stop_times.groupBy("schedule_digest", "trip_id")
             .agg(F.min_by("departure_time", "stop_sequence").alias("_dep")))
    return first.select("schedule_digest", "trip_id",
                        format_day_time(gtfs_seconds("_dep"), wrap).alias("start_time"))


def route_service_summary(trips: DataFrame, stop_times: DataFrame, days: DataFrame) -> DataFrame:
    """Runs, stop visits and the service span per version, route and date.

    Stop times are first reduced to one row per trip, so the date expansion
    multiplies trips, not stop rows.
    """
    per_trip = (with_seconds(stop_times)
                .groupBy("schedule_digest", "trip_id")
                .agg(F.count(F.lit(1)).alias("visits"),
                     F.min("departure_sec").alias("first_dep"),
                     F.max("arrival_sec").alias("last_arr")))
    runs = (trips.select("schedule_digest", "trip_id", "route_id", "service_id")
            .join(days, ["schedule_digest", "service_id"])
            .join(per_trip, ["schedule_digest", "trip_id"], "left"))
    return (runs.groupBy("schedule_digest", "route_id", "service_date")
            .agg(F.count(F.lit(1)).alias("runs"),
                 F.coalesce(F.sum("visits"), F.lit(0)).cast("long").alias("stop_visits"),
                 F.min("first_dep").cast("int").alias("first_departure_sec"),
                 F.max("last_arr").cast("int").alias("last_arrival_sec")))


def timetable_validation(trips: DataFrame, stop_times: DataFrame, routes: DataFrame, calendar: DataFrame,
                         calendar_dates: DataFrame) -> DataFrame:
    """Rows that break references or formats the matching jobs rely on, one row per reason.

    Reasons: ``unknown_trip``, ``unknown_route``, ``unknown_service``, ``bad_time``,
    ``departure_before_arrival`` and ``time_goes_back`` (an arrival before the
    previous stop's departure in sequence order, missing times skipped).
    """
    st = with_seconds(stop_times).withColumn(
        "row_key", F.concat_ws("#", "trip_id", F.col("stop_sequence").cast("string")))
    trip_keys = trips.select("schedule_digest", "trip_id").distinct()
    unknown_trip = st.join(trip_keys, ["schedule_digest", "trip_id"], "left_anti").select(
        F.lit("stop_times").alias("table_name"), "schedule_digest", "row_key", F.lit("unknown_trip").alias("reason"))
    route_keys = routes.select("schedule_digest", "route_id").distinct()
    unknown_route = trips.join(route_keys, ["schedule_digest", "route_id"], "left_anti").select(
        F.lit("trips").alias("table_name"), "schedule_digest", F.col("trip_id").alias("row_key"),
        F.lit("unknown_route").alias("reason"))
    services = (calendar.select("schedule_digest", "service_id")
                .unionByName(calendar_dates.select("schedule_digest", "service_id")).distinct())
    unknown_service = trips.join(services, ["schedule_digest", "service_id"], "left_anti").select(
        F.lit("trips").alias("table_name"), "schedule_digest", F.col("trip_id").alias("row_key"),
        F.lit("unknown_service").alias("reason"))

    def bad(text, secs):
        return F.col(text).isNotNull() & (trimmed(text) != "") & F.col(secs).isNull()

    # The previous stop's departure, skipping stops without one, within one trip.
    w = (Window.partitionBy("schedule_digest", "trip_id").orderBy("stop_sequence")
         .rowsBetween(Window.unboundedPreceding, -1))
    checked = st.withColumn("_prev_dep", F.last("departure_sec", ignorenulls=True).over(w))
    reasons = F.array(
        F.when(bad("arrival_time", "arrival_sec") | bad("departure_time", "departure_sec"), F.lit("bad_time")),
        F.when(F.col("departure_sec") < F.col("arrival_sec"), F.lit("departure_before_arrival")),
        F.when(F.col("arrival_sec") < F.col("_prev_dep"), F.lit("time_goes_back")))
    formats = (checked.select("schedule_digest", "row_key", F.explode(reasons).alias("reason"))
               .filter(F.col("reason").isNotNull())
               .select(F.lit("stop_times").alias("table_name"), "schedule_digest", "row_key", "reason"))
    return (unknown_trip.unionByName(unknown_route).unionByName(unknown_service).unionByName(formats)
            .distinct())
