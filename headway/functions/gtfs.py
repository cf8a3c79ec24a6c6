"""Column expressions shared by the timetable and realtime operators.

Everything here is a built-in Spark expression, so it stays inside whole-stage
code generation. No expression depends on the session time zone: instants are
epoch seconds computed with explicit zone conversions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# GTFS stop time text: hours (may exceed 24), two-digit minutes and seconds below 60.
TIME_PATTERN = r"^([0-9]+):([0-5][0-9]):([0-5][0-9])$"
# Realtime and calendar dates on the wire: eight digits, year month day.
DATE_PATTERN = r"^[0-9]{8}$"
SECONDS_PER_DAY = 86400
HALF_DAY = 43200


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trimmed(text) -> Column:
    """Text without white space of any kind at either end."""
    return F.btrim(_col(text), F.lit(" \t\n\r\x0b\x0c"))


def gtfs_seconds(text) -> Column:
    """``H:MM:SS`` text, after trimming white space, as seconds since the service-day origin.

    Empty or unparsable text gives null, and so do hours beyond any calendar; hours may exceed 24.
    """
    t = trimmed(text)
    ok = t.rlike(TIME_PATTERN)
    h = F.regexp_extract(t, TIME_PATTERN, 1)
    m = F.regexp_extract(t, TIME_PATTERN, 2)
    s = F.regexp_extract(t, TIME_PATTERN, 3)
    secs = h.try_cast("int").cast("long") * 3600 + m.try_cast("int") * 60 + s.try_cast("int")
    return F.when(ok, secs).try_cast("int")


def format_day_time(seconds, wrap: bool = True) -> Column:
    """Seconds as ``HH:MM:SS``; with ``wrap`` the hours are taken modulo 24."""
    s = _col(seconds)
    if wrap:
        s = F.pmod(s, F.lit(SECONDS_PER_DAY))
    return F.when(s.isNotNull(), F.format_string(
        "%02d:%02d:%02d", (s / 3600).cast("int"), (F.pmod(s, F.lit(3600)) / 60).cast("int"), F.pmod(s, F.lit(60))))


def parse_yyyymmdd(text) -> Column:
    """Strict ``yyyyMMdd`` text to a date; anything else is null."""
    t = _col(text)
    return F.when(t.rlike(DATE_PATTERN), F.try_to_date(t, "yyyyMMdd"))


def format_yyyymmdd(date) -> Column:
    return F.date_format(_col(date), "yyyyMMdd")


def service_day_origin(service_date, timezone) -> Column:
    """Epoch seconds of local noon of the service date in ``timezone``, minus 12 hours.

    This is the GTFS origin of stop times; on daylight-saving days it differs from
    local midnight by an hour.
    """
    noon_wall = F.timestamp_seconds(F.unix_date(_col(service_date)).cast("long") * SECONDS_PER_DAY + HALF_DAY)
    return F.unix_seconds(F.to_utc_timestamp(noon_wall, _col(timezone))) - HALF_DAY


def local_day_seconds(instant, timezone) -> Column:
    """Seconds since local midnight of an epoch instant in ``timezone``."""
    wall = F.unix_seconds(F.from_utc_timestamp(F.timestamp_seconds(_col(instant)), _col(timezone)))
    return F.pmod(wall, F.lit(SECONDS_PER_DAY))


def local_date(instant, timezone) -> Column:
    """The local calendar date of an epoch instant in ``timezone``."""
    wall = F.unix_seconds(F.from_utc_timestamp(F.timestamp_seconds(_col(instant)), _col(timezone)))
    return F.date_from_unix_date(F.floor(wall / SECONDS_PER_DAY).cast("int"))


def empty_to_null(c) -> Column:
    return F.nullif(_col(c), F.lit(""))


def non_empty(c) -> Column:
    c = _col(c)
    return c.isNotNull() & (c != F.lit(""))


def digest_of(sha_hex) -> Column:
    """A timetable version's name: the first six hex digits of its SHA-256, lower case."""
    return F.lower(F.substring(_col(sha_hex), 1, 6))


def id_suffixes(trip_id, separator: str = "_") -> Column:
    """Every text that follows an occurrence of ``separator`` in ``trip_id``, as an array.

    A realtime ID matches a timetable ID by suffix exactly when it equals one of
    these, which turns the literal ends-with test into an equi-join key.
    """
    import re
    parts = F.split(_col(trip_id), re.escape(separator), -1)
    n = F.size(parts)
    return F.when(n > 1, F.transform(
        F.sequence(F.lit(2), n),
        lambda i: F.array_join(F.slice(parts, i, n - i + 1), separator)))
