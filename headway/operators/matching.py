"""Matching realtime trip updates and vehicle positions to scheduled runs.

The per-message lookups of a transit feed normaliser become set-based joins:

* Every timetable trip gets one tier-0 key (its own ID) and one tier-1 key per
  occurrence of the separator (the text after it). A realtime ID matches by
  suffix exactly when it equals a tier-1 key, so the literal ends-with test is an
  equi-join on (route, key) instead of a nested loop.
* Candidate runs must run on the realtime start date (a join to the dated
  service list) and have a stop event at the anchor stop (a join to stop times on
  (version, trip, stop)).
* A match depends on route, trip ID, date and stop alone, and a run sends these in
  many snapshots. So the distinct lookups are matched once, on narrow rows, and the
  result is joined back as one small array with an entry per version.
* Stop updates are most of an archive, so they are shuffled once: all reports of a train
  go to one place, where repeated rows are dropped, and where its matches and then the stop
  lists of its runs are brought to them. Rows are multiplied by the versions there.
* Trip updates take the best candidate: exact tier first, then the earliest
  anchor stop, then the smaller trip ID. Vehicle positions accept a tier only
  when exactly one stop-event row fits.
* Stop updates are aligned to the matched trip's stop list with a greedy,
  loop-safe cursor written as a higher-order ``aggregate``; delays follow.

All joins carry ``schedule_digest``, so each entity is matched against every
retained version at once.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from headway.functions.gtfs import id_suffixes, non_empty, parse_yyyymmdd, service_day_origin
from headway.operators.entities import ENTITY_KEY
from headway.operators.schedule import (frequency_trips, service_days, stop_index, trip_stop_lists,
                                        version_timezones, with_seconds)
from headway.operators.versions import MAX_VERSIONS, retained_digest_list

TIER_NAMES = ("exact", "by_suffix")
SCHEDULED = 0
MATCH_KEY = ENTITY_KEY + ["schedule_digest"]


class Timetable:
    """The retained timetable versions, prepared for matching.

    ``max_versions`` bounds the version list. It is resolved once, when the
    timetable is prepared, and restricts every timetable table by a literal
    filter that the Parquet scans apply.
    """

    def __init__(self, trips: DataFrame, stop_times: DataFrame, calendar: DataFrame, calendar_dates: DataFrame,
                 agency: DataFrame, frequencies: DataFrame, fetches: DataFrame,
                 max_versions: int = MAX_VERSIONS, separator: str = "_"):
        self.fetches = fetches
        self.max_versions = max_versions
        self.separator = separator
        self.digests = retained_digest_list(fetches, max_versions)

        def keep(df: DataFrame) -> DataFrame:
            return df.filter(F.col("schedule_digest").isin(self.digests))

        self.trips = keep(trips)
        self.stop_times = keep(stop_times)
        self.calendar = keep(calendar)
        self.calendar_dates = keep(calendar_dates)
        self.agency = keep(agency)
        self.frequencies = keep(frequencies)

    @classmethod
    def from_archive(cls, archive, **options) -> "Timetable":
        return cls(archive.trips, archive.stop_times, archive.calendar, archive.calendar_dates, archive.agency,
                   archive.frequencies, archive.fetches, **options)

    @cached_property
    def runnable_trips(self) -> DataFrame:
        """Trips eligible for matching and cancellation: not frequency-based."""
        return (self.trips.select("schedule_digest", "trip_id", "route_id", "service_id")
                .join(frequency_trips(self.frequencies).drop("is_frequency"), ["schedule_digest", "trip_id"],
                      "left_anti"))

    @cached_property
    def trip_keys(self) -> DataFrame:
        """(digest, route, key, tier, trip, service): the equi-join keys of both match tiers."""
        t = self.runnable_trips
        exact = t.withColumn("key", F.col("trip_id")).withColumn("tier", F.lit(0))
        suffix = (t.withColumn("key", F.explode(id_suffixes("trip_id", self.separator)))
                  .withColumn("tier", F.lit(1)))
        return exact.unionByName(suffix)

    @cached_property
    def days(self) -> DataFrame:
        return service_days(self.calendar, self.calendar_dates)

    @cached_property
    def stops(self) -> DataFrame:
        """Indexed stop rows of retained versions, times in seconds."""
        return stop_index(with_seconds(self.stop_times)).select(
            "schedule_digest", "trip_id", "stop_id", "stop_sequence", "stop_index", "arrival_sec", "departure_sec")

    @cached_property
    def stop_lists(self) -> DataFrame:
        return trip_stop_lists(self.stop_times)

    @cached_property
    def timezones(self) -> DataFrame:
        return version_timezones(self.agency)

    def candidate_trips(self, lookups: DataFrame) -> DataFrame:
        """Joins lookups (route_id, rt_trip_id, start_date) to trips of both tiers running that date."""
        keys = self.trip_keys.withColumnRenamed("key", "rt_trip_id")
        days = self.days.withColumnRenamed("service_date", "start_date")
        return (lookups.join(keys, ["route_id", "rt_trip_id"])
                .join(days, ["schedule_digest", "service_id", "start_date"], "left_semi"))


def _lookup(stop_id: str, sequence: str, usable_stop: F.Column) -> F.Column:
    """All that a match depends on, as one join key; null when nothing can match."""
    usable = non_empty("route_id") & non_empty("rt_trip_id") & F.col("start_date").isNotNull() & usable_stop
    return F.when(usable, F.struct("route_id", "rt_trip_id", "start_date", F.col(stop_id).alias("stop_id"),
                                   F.col(sequence).alias("stop_sequence")))


def trip_update_keys(entities: DataFrame) -> DataFrame:
    """Trip updates with their match keys and anchor stop; repeated rows are kept."""
    tu = entities.filter(F.col("trip_update").isNotNull())
    updates = "trip_update.stop_time_update"
    pos = F.array_position(F.transform(f"{updates}.stop_id", lambda stop: stop.isNotNull()), F.lit(True))
    at = F.when(pos > 0, pos - 1).cast("int")
    # Flat and without the fields that no delay needs: about a third of the bytes.
    stus = F.arrays_zip(*[F.col(f"{updates}.{field}").alias(field.replace(".", "_")) for field in (
        "stop_id", "stop_sequence", "arrival.time", "arrival.delay", "departure.time", "departure.delay",
        "schedule_relationship")])
    keys = tu.select(
        *ENTITY_KEY,
        F.col("trip_update.trip.route_id").alias("route_id"),
        F.col("trip_update.trip.trip_id").alias("rt_trip_id"),
        F.col("trip_update.trip.start_date").alias("start_date_text"),
        parse_yyyymmdd("trip_update.trip.start_date").alias("start_date"),
        F.get(f"{updates}.stop_id", at).alias("anchor_stop_id"),
        F.get(f"{updates}.stop_sequence", at).alias("anchor_seq"),
        stus.alias("stus"),
        F.col("trip_update.delay").alias("tu_delay"),
        F.col("trip_update.timestamp").alias("tu_timestamp"),
        F.col("trip_update.trip.schedule_relationship").alias("schedule_relationship"),
        F.col("trip_update.vehicle.id").alias("vehicle_id"),
        F.col("trip_update.trip.ext.train_id").alias("train_id"))
    return keys.withColumn("lookup", _lookup("anchor_stop_id", "anchor_seq", non_empty("anchor_stop_id")))


def vehicle_keys(entities: DataFrame) -> DataFrame:
    """Vehicle positions with their match keys and stop filters; repeated rows are kept."""
    vp = entities.filter(F.col("vehicle").isNotNull())
    keys = vp.select(
        *ENTITY_KEY,
        F.col("vehicle.trip.route_id").alias("route_id"),
        F.col("vehicle.trip.trip_id").alias("rt_trip_id"),
        F.col("vehicle.trip.start_date").alias("start_date_text"),
        parse_yyyymmdd("vehicle.trip.start_date").alias("start_date"),
        F.col("vehicle.stop_id").alias("vp_stop_id"),
        F.col("vehicle.current_stop_sequence").alias("vp_seq"),
        F.col("vehicle.trip.schedule_relationship").alias("schedule_relationship"),
        F.col("vehicle.vehicle.id").alias("vehicle_id"),
        F.col("vehicle.trip.ext.train_id").alias("train_id"))
    return keys.withColumn("lookup", _lookup("vp_stop_id", "vp_seq",
                                             F.col("vp_stop_id").isNull() | non_empty("vp_stop_id")))


def lookups_of(keys: DataFrame) -> DataFrame:
    """The distinct lookups of match keys, with their fields as columns."""
    return keys.select("lookup").filter(F.col("lookup").isNotNull()).distinct().select("lookup", "lookup.*")


def tu_candidates(tt: Timetable, lookups: DataFrame) -> DataFrame:
    """Stop events at each lookup's anchor stop, per version and tier.

    Rows: lookup, schedule_digest, tier, trip_id (timetable), stop_index.
    """
    stops = tt.stops.select("schedule_digest", "trip_id", "stop_id", F.col("stop_sequence").alias("_seq"),
                            "stop_index")
    return (tt.candidate_trips(lookups)
            .join(stops, ["schedule_digest", "trip_id", "stop_id"])
            .filter(F.col("stop_sequence").isNull() | (F.col("stop_sequence") == F.col("_seq")))
            .select("lookup", "schedule_digest", "tier", "trip_id", "stop_index"))


def tu_method(tier) -> F.Column:
    return F.concat(F.lit("trip_"), F.get(F.array(*[F.lit(t) for t in TIER_NAMES]), tier), F.lit("_stop_id"),
                    F.when(F.col("anchor_seq").isNotNull(), F.lit("_stop_seq")).otherwise(F.lit("")))


BEST = "array<struct<tier:int,trip_id:string>>"


def best_trip_update_runs(tt: Timetable, lookups: DataFrame) -> DataFrame:
    """Per lookup, ``best``: the chosen run of each retained version, in the order of ``tt.digests``."""
    def best(digest):
        order = F.struct("tier", "stop_index", "trip_id")
        return F.min(F.when(F.col("schedule_digest") == digest, order))

    chosen = F.transform(F.array(*[best(d) for d in tt.digests]).cast(
        "array<struct<tier:int,stop_index:int,trip_id:string>>"),
        lambda b: F.when(b.isNotNull(), F.struct(b["tier"].alias("tier"), b["trip_id"].alias("trip_id"))))
    return tu_candidates(tt, lookups).groupBy("lookup").agg(chosen.cast(BEST).alias("best"))


def _train(other) -> F.Column:
    """What tells trains apart, from a ``lookup``; rows without one are spread by ``other`` instead."""
    return F.struct(*[F.col(f"lookup.{c}").alias(c) for c in ("route_id", "rt_trip_id", "start_date")],
                    F.when(F.col("lookup").isNull(), other).cast("long").alias("other"))


def _with_runs(tt: Timetable, keys: DataFrame, best: DataFrame, distinct: bool = False) -> DataFrame:
    """Brings the chosen runs to the rows that asked for them: ``_versions`` pairs each ``digest`` with its ``run``.

    The result is partitioned by ``train``, and repeated rows are gone.
    """
    found = (best.groupBy(_train(F.lit(None)).alias("train"), "best").agg(F.collect_list("lookup").alias("lookups"))
             .groupBy("train").agg(F.collect_list(F.struct("lookups", "best")).alias("_found")))
    rows = keys.withColumn("train", _train(F.xxhash64(*ENTITY_KEY))).repartition("train")
    if not distinct:
        rows = rows.dropDuplicates(["train", *ENTITY_KEY])
    own = F.get(F.filter("_found", lambda f: F.array_contains(f["lookups"], F.col("lookup"))), 0)["best"]
    return (rows.join(found.hint("shuffle_hash"), "train", "left")
            .withColumn("_versions", _by_version(tt, F.coalesce(own, F.array().cast(BEST)))).drop("_found", "lookup"))


def _by_version(tt: Timetable, best) -> F.Column:
    return F.arrays_zip(F.array(*[F.lit(d) for d in tt.digests]).cast("array<string>").alias("digest"), best.alias("run"))


def _run_columns(version: str, method) -> dict[str, F.Column]:
    """The columns that describe the run chosen in one ``version``."""
    tier = F.col(f"{version}.run.tier")
    return {"schedule_digest": F.col(f"{version}.digest"), "matched_trip_id": F.col(f"{version}.run.trip_id"),
            "tier": tier, "method": F.when(tier.isNotNull(), method(tier))}


def per_version(tt: Timetable, keys: DataFrame, best: DataFrame, method, distinct: bool = False) -> DataFrame:
    """Brings the chosen runs to the rows that asked for them and gives each row one copy per version.

    The result is partitioned by ``train``, and repeated rows are gone.
    """
    return (_with_runs(tt, keys, best, distinct).withColumn("_v", F.explode("_versions"))
            .withColumns(_run_columns("_v", method)).drop("_v", "_versions"))


def match_trip_updates(tt: Timetable, entities: DataFrame, distinct: bool = False,
                       snapshots: DataFrame | None = None) -> DataFrame:
    """One row per (trip update, retained version) with the chosen run, if any.

    Carries the entity's keys and stop updates so that alignment, delays and
    rewrites need no second pass over the entities. ``distinct`` says that the
    entities hold no repeated rows. With ``snapshots`` the header time comes along as ``feed_ts``.
    """
    return per_version(tt, *_keys_and_runs(tt, entities, snapshots), tu_method, distinct)


def _keys_and_runs(tt: Timetable, entities: DataFrame, snapshots: DataFrame | None) -> tuple[DataFrame, DataFrame]:
    """Trip updates with their match keys, and the runs chosen for their lookups."""
    keys = trip_update_keys(entities)
    best = best_trip_update_runs(tt, lookups_of(keys))
    if snapshots is not None:
        keys = keys.join(snapshots.select("feed_name", "snapshot_id", "feed_ts"), ["feed_name", "snapshot_id"], "left")
    return keys, best


def vp_candidates(tt: Timetable, lookups: DataFrame) -> DataFrame:
    """Stop-event rows fitting each lookup of a vehicle position, per version and tier."""
    trips = tt.candidate_trips(lookups)
    stops = tt.stops.select("schedule_digest", "trip_id", "stop_id", F.col("stop_sequence").alias("_seq"))
    by_stop = (trips.filter(F.col("stop_id").isNotNull())
               .join(stops, ["schedule_digest", "trip_id", "stop_id"]))
    # Without a stop ID every stop of the trip fits; the trip's own stop list bounds the fan-out.
    any_stop = (trips.filter(F.col("stop_id").isNull())
                .join(stops.drop("stop_id"), ["schedule_digest", "trip_id"]))
    return (by_stop.unionByName(any_stop)
            .filter(F.col("stop_sequence").isNull() | (F.col("stop_sequence") == F.col("_seq")))
            .select("lookup", "schedule_digest", "tier", "trip_id"))


def vp_method(tier) -> F.Column:
    return F.concat(F.lit("stop_times_"), F.get(F.array(*[F.lit(t) for t in TIER_NAMES]), tier),
                    F.when(F.col("vp_stop_id").isNotNull(), F.lit("_stop_id")).otherwise(F.lit("")),
                    F.when(F.col("vp_seq").isNotNull(), F.lit("_stop_seq")).otherwise(F.lit("")))


def best_vehicle_runs(tt: Timetable, lookups: DataFrame) -> DataFrame:
    """Per lookup, ``best``: each version's run of the first tier with exactly one fitting stop event."""
    def only(digest, tier):
        fits = (F.col("schedule_digest") == digest) & (F.col("tier") == tier)
        return F.when(F.count_if(fits) == 1, F.struct(F.lit(tier).alias("tier"),
                                                      F.min(F.when(fits, F.col("trip_id"))).alias("trip_id")))

    best = F.array(*[F.coalesce(*[only(d, t) for t in range(len(TIER_NAMES))]) for d in tt.digests])
    return vp_candidates(tt, lookups).groupBy("lookup").agg(best.cast(BEST).alias("best"))


def match_vehicle_positions(tt: Timetable, entities: DataFrame, distinct: bool = False) -> DataFrame:
    """One row per (vehicle position, retained version): a tier counts only with exactly one fitting row.

    ``distinct`` says that the entities hold no repeated rows.
    """
    keys = vehicle_keys(entities)
    best = best_vehicle_runs(tt, lookups_of(keys))
    return per_version(tt, keys, best, vp_method, distinct)


def stop_visits(stops) -> F.Column:
    """A trip's visits per stop ID: map of stop_id to its (stop_index, stop_sequence) list in stop order.

    Built once per trip, so aligning an update looks at the one or two visits of
    its own stop instead of scanning the whole stop list.
    """
    ids = F.array_distinct(F.transform(stops, lambda s: s["stop_id"]))
    return F.map_from_arrays(ids, F.transform(ids, lambda k: F.transform(
        F.filter(stops, lambda s: s["stop_id"] == k),
        lambda s: F.struct(s["stop_index"].alias("stop_index"), s["stop_sequence"].alias("stop_sequence")))))


#: Stands for the index of a stop that a run visits more than once.
MANY = -2


def _align(stus, visits) -> F.Column:
    """Greedy loop-safe alignment: the scheduled stop index of each stop update, or null.

    A cursor starts at -1; each update takes the first scheduled visit of its stop
    ID after the cursor (with the same sequence when the update has one) and moves
    the cursor there. A miss leaves the cursor unchanged.
    """
    def step(acc, u):
        candidates = F.coalesce(F.try_element_at(visits, u["stop_id"]), F.array())
        hit = F.get(F.filter(candidates, lambda s: (s["stop_index"] > acc["cur"])
                             & (u["stop_sequence"].isNull() | (s["stop_sequence"] == u["stop_sequence"]))), 0)
        return F.struct(F.coalesce(hit["stop_index"], acc["cur"]).alias("cur"),
                        F.concat(acc["idx"], F.array(hit["stop_index"])).alias("idx"))

    def only_visit(u, found):
        """The index of a stop that the run visits once, MANY for one that it visits again, or null."""
        fits = u["stop_sequence"].isNull() | (found[0]["stop_sequence"] == u["stop_sequence"])
        return F.when(F.size(found) > 1, F.lit(MANY)).when(fits, F.get(found, 0)["stop_index"])

    def settled(indexes):
        """Mostly every stop has one visit and they come in order: then each update simply gets that."""
        hits = F.array_compact(indexes)
        in_order = (hits == F.sort_array(F.array_distinct(hits))) & ~F.array_contains(hits, F.lit(MANY))
        init = F.struct(F.lit(-1).alias("cur"), F.array().cast("array<int>").alias("idx"))
        return F.when(in_order, indexes).otherwise(F.aggregate(stus, init, step)["idx"])

    stus = F.coalesce(stus, F.array())
    # Each stop's visits are searched for once, and the indexes, inside a one-element array, are found once.
    found = F.transform(stus, lambda u: F.try_element_at(visits, u["stop_id"]))
    return F.get(F.transform(F.array(F.zip_with(stus, found, only_visit)), settled), 0)


def _event_delay(time, delay, sched_sec, origin, aligned) -> F.Column:
    computed = (time - (origin + sched_sec)).try_cast("int")
    return F.when(aligned & time.isNotNull() & sched_sec.isNotNull(), computed).otherwise(delay)


RUN = ("schedule_digest", "matched_trip_id")


def _stop_lists(tt: Timetable, runs: DataFrame) -> DataFrame:
    """The stop lists of each train's ``runs`` (``_of``, version and trip).

    Versions mostly agree on a train's stops, so a list names the ``_runs`` that have it.
    """
    return (runs.join(tt.stop_lists.withColumnRenamed("trip_id", "matched_trip_id"), [*RUN])
            .groupBy("_of", "stops").agg(F.collect_list(F.struct(*RUN)).alias("_runs"))
            .withColumn("_visits", stop_visits(F.col("stops"))))


def _pairs(visits) -> F.Column:
    return F.arrays_zip(F.coalesce("stus", F.array()).alias("u"), _align(F.col("stus"), visits).alias("k"))


def _with_origin(tt: Timetable, rows: DataFrame) -> DataFrame:
    return (rows.join(F.broadcast(tt.timezones), "schedule_digest", "left")
            .withColumn("origin", service_day_origin("start_date", "agency_timezone")).drop("agency_timezone"))


def align_matched(tt: Timetable, matched: DataFrame) -> DataFrame:
    """Adds what every delay is computed from: the run's ``stops``, its day's ``origin`` and ``aligned``.

    ``aligned`` pairs each stop update ``u`` with its scheduled stop index ``k``, in
    list order; it is null for unmatched rows. Readers take only the fields that they
    need from it, with ``aligned_fields``.

    The stop lists go to where the reports of each train are.
    """
    runs = (matched.filter(F.col("matched_trip_id").isNotNull())
            .select(F.col("train").alias("_of"), "schedule_digest", "matched_trip_id").distinct())
    own = (F.col("train") == F.col("_of")) & F.array_contains("_runs", F.struct(*RUN))
    return (_with_origin(tt, matched.join(_stop_lists(tt, runs).hint("shuffle_hash"), own, "left"))
            .withColumn("aligned", F.when(F.col("matched_trip_id").isNotNull(), _pairs(F.col("_visits"))))
            .drop("_visits", "_runs", "_of", "train"))


def aligned_trip_updates(tt: Timetable, entities: DataFrame, distinct: bool = False,
                         snapshots: DataFrame | None = None) -> DataFrame:
    """The matched rows of ``match_trip_updates`` with what ``align_matched`` adds.

    Each trip update is aligned once with every different stop list of its runs, and gets
    its copies per version afterwards.
    """
    keys, best = _keys_and_runs(tt, entities, snapshots)
    runs = (best.select(_train(F.lit(None)).alias("_of"), F.explode(_by_version(tt, F.col("best"))).alias("_v"))
            .select("_of", F.col("_v.digest").alias("schedule_digest"), F.col("_v.run.trip_id").alias("matched_trip_id"))
            .filter(F.col("matched_trip_id").isNotNull()).distinct())
    lists = _stop_lists(tt, runs).groupBy("_of").agg(F.collect_list(F.struct("stops", "_runs", "_visits")).alias("_lists"))

    def chosen(listed):
        """The versions whose run has this stop list."""
        return F.filter("_versions", lambda v: F.array_contains(listed["_runs"], F.struct(
            v["digest"].alias(RUN[0]), v["run"]["trip_id"].alias(RUN[1]))))

    aligned = F.transform(F.filter("_lists", lambda x: F.size(chosen(x)) > 0), lambda x: F.struct(
        x["stops"].alias("stops"), _pairs(x["_visits"]).alias("aligned"), chosen(x).alias("versions")))
    rows = (_with_runs(tt, keys, best, distinct).join(lists.hint("shuffle_hash"), F.col("train") == F.col("_of"))
            .withColumn("_list", F.explode_outer(aligned)).drop("_lists", "_of", "_versions", "train")
            .withColumn("_v", F.explode("_list.versions")))
    return _with_origin(tt, rows.withColumns(
        _run_columns("_v", tu_method) | {c: F.col(f"_list.{c}") for c in ("stops", "aligned")}).drop("_list", "_v"))


def aligned_fields(pair, pos) -> dict[str, F.Column]:
    """One aligned stop update's scheduled instants, delays and rewritten fields, by name.

    ``pair`` is an element of ``aligned`` and ``pos`` its position; the row's
    ``stops`` and ``origin`` must be in scope.
    """
    u, k = pair["u"], pair["k"]
    hit = k.isNotNull()
    stop, origin = F.get(F.col("stops"), k), F.col("origin")
    return {
        "stu_pos": pos.cast("int"),
        "stop_id": u["stop_id"],
        "aligned_index": k,
        "stop_sequence": F.when(hit, stop["stop_sequence"]).otherwise(u["stop_sequence"]),
        "arrival_time": u["arrival_time"],
        "arrival_delay": _event_delay(u["arrival_time"], u["arrival_delay"], stop["arrival_sec"], origin, hit),
        "departure_time": u["departure_time"],
        "departure_delay": _event_delay(u["departure_time"], u["departure_delay"], stop["departure_sec"], origin, hit),
        "schedule_relationship": F.when(hit, F.lit(SCHEDULED)).otherwise(u["schedule_relationship"]),
        "sched_arrival": F.when(hit, origin + stop["arrival_sec"]),
        "sched_departure": F.when(hit, origin + stop["departure_sec"]),
    }


def aligned_array(*fields: str) -> F.Column:
    """The named fields of every aligned stop update, as an array in list order."""
    def element(pair, pos):
        values = aligned_fields(pair, pos)
        return F.struct(*[values[name].alias(name) for name in fields])
    return F.transform("aligned", element)


def trip_delay_of(now) -> F.Column:
    """The delay of the first event after ``now`` that has one, in list order, arrival first."""
    def events(pair, pos):
        values = aligned_fields(pair, pos)
        return F.array(*[F.struct(values["stu_pos"].alias("stu_pos"), F.lit(kind).alias("kind"),
                                  F.when(values[f"{kind}_time"] > now, values[f"{kind}_delay"]).alias("delay"))
                         for kind in ("arrival", "departure")])
    return F.get(F.filter(F.flatten(F.transform("aligned", events)), lambda e: e["delay"].isNotNull()), 0)


def with_trip_delay(aligned: DataFrame, snapshots: DataFrame, now=None) -> DataFrame:
    """Adds ``trip_delay`` (struct of delay, stu_pos, kind, source) to matched trip updates.

    ``now`` defaults to each snapshot's header time, which is looked up unless the rows bring it along.
    """
    if "feed_ts" not in aligned.columns:
        aligned = aligned.join(snapshots.select("feed_name", "snapshot_id", "feed_ts"), ["feed_name", "snapshot_id"], "left")
    now_col = F.col("feed_ts") if now is None else F.lit(int(now))
    # In a column of its own, so that the search runs once per row and not once per field below.
    df = aligned.withColumn("_first", trip_delay_of(now_col))
    first = F.col("_first")
    given = F.col("tu_delay").isNotNull()
    est = F.struct(
        F.when(given, F.col("tu_delay")).otherwise(first["delay"]).cast("int").alias("delay"),
        F.when(given, F.lit(None)).otherwise(first["stu_pos"]).cast("int").alias("stu_pos"),
        F.when(given, F.lit(None)).otherwise(first["kind"]).alias("kind"),
        F.when(given, F.lit("given")).when(first.isNotNull(), F.lit("estimated")).alias("source"))
    return df.withColumn("trip_delay", est).drop("feed_ts", "_first")


def rewrite_columns(kind: str) -> list:
    """Post-matching trip ID, relationship and vehicle ID of a matched or unmatched entity."""
    matched = F.col("matched_trip_id").isNotNull()
    vehicle = (F.when(non_empty("vehicle_id"), F.col("vehicle_id"))
               .when(matched & non_empty("train_id"), F.col("train_id"))
               .otherwise(F.col("vehicle_id")))
    return [F.lit(kind).alias("kind"),
            F.coalesce("matched_trip_id", "rt_trip_id").alias("trip_id"),
            F.when(matched, F.lit(SCHEDULED)).otherwise(F.col("schedule_relationship")).alias("schedule_relationship"),
            vehicle.alias("vehicle_id")]


def rewritten_trips(tu_matched: DataFrame, vp_matched: DataFrame) -> DataFrame:
    """Per (entity, version, kind): the trip ID, relationship and vehicle ID after matching."""
    cols = MATCH_KEY + ["route_id", "start_date", "matched_trip_id"]
    return (tu_matched.select(*cols, *rewrite_columns("trip_update"))
            .unionByName(vp_matched.select(*cols, *rewrite_columns("vehicle"))))
