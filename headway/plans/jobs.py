"""Published jobs: each takes a Spark session and an archive folder and returns a DataFrame.

These are the entry points a user runs; they read the archive tables, call the
operators, and project the documented columns. Jobs with side effects
(``write_*``) write under an output folder given by the caller.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from headway.operators import audits as A
from headway.operators import cancellations as C
from headway.operators import entities as E
from headway.operators import history as H
from headway.operators import matching as M
from headway.operators import reports as R
from headway.operators import schedule as S
from headway.operators import versions as V
from headway.plans import pipeline as P
from headway.session import materialize, new_work_dir, work_scope
from headway.sources import gtfs_realtime as G
from headway.sources import schemas
from headway.sources.tables import Archive
from headway.sources.versioned import VersionedTable

KEY = E.ENTITY_KEY
MKEY = M.MATCH_KEY


def _tt(a: Archive) -> M.Timetable:
    return M.Timetable.from_archive(a)


# Timetable versions ---------------------------------------------------------------------------

def version_changes(spark: SparkSession, archive_dir: str) -> DataFrame:
    return V.version_changes(Archive(spark, archive_dir).fetches)


def version_retention(spark: SparkSession, archive_dir: str, max_versions: int = V.MAX_VERSIONS) -> DataFrame:
    return V.version_retention(Archive(spark, archive_dir).fetches, max_versions)


def realtime_feed_names(a: Archive) -> DataFrame:
    return a.snapshots.select("feed_name").unionByName(a.payloads.select("feed_name")).distinct()


def feed_catalog(spark: SparkSession, archive_dir: str) -> DataFrame:
    a = Archive(spark, archive_dir)
    return V.feed_catalog(a.fetches, realtime_feed_names(a))


def version_fanout(spark: SparkSession, archive_dir: str) -> DataFrame:
    a = Archive(spark, archive_dir)
    return V.version_fanout(a.entities, a.fetches)


def version_diff_trips(spark: SparkSession, archive_dir: str) -> DataFrame:
    a = Archive(spark, archive_dir)
    return V.version_diff_trips(a.trips, a.stop_times, a.fetches)


# Timetables -------------------------------------------------------------------------------------

def schedule_import(spark: SparkSession, archive_dir: str) -> DataFrame:
    a = Archive(spark, archive_dir)
    return S.schedule_import(a.trips, a.stop_times, a.frequencies)


def service_days(spark: SparkSession, archive_dir: str, from_date=None, to_date=None) -> DataFrame:
    a = Archive(spark, archive_dir)
    return S.service_days(a.calendar, a.calendar_dates, from_date, to_date)


def stop_index(spark: SparkSession, archive_dir: str) -> DataFrame:
    st = Archive(spark, archive_dir).stop_times
    return S.stop_index(st).select("schedule_digest", "trip_id", "stop_sequence", "stop_id", "stop_index")


def scheduled_stop_events(spark: SparkSession, archive_dir: str, from_date=None, to_date=None) -> DataFrame:
    a = Archive(spark, archive_dir)
    days = S.service_days(a.calendar, a.calendar_dates, from_date, to_date)
    return S.scheduled_stop_events(a.trips, a.stop_times, days, a.agency, a.frequencies)


def timetabled_runs(spark: SparkSession, archive_dir: str, from_date=None, to_date=None) -> DataFrame:
    a = Archive(spark, archive_dir)
    days = S.service_days(a.calendar, a.calendar_dates, from_date, to_date)
    return S.timetabled_runs(a.trips, days, a.frequencies)


def run_start_time(spark: SparkSession, archive_dir: str, wrap: bool = True) -> DataFrame:
    return S.run_start_time(Archive(spark, archive_dir).stop_times, wrap)


def matched_trip_stops(spark: SparkSession, archive_dir: str, from_date=None, to_date=None) -> DataFrame:
    a = Archive(spark, archive_dir)
    days = S.service_days(a.calendar, a.calendar_dates, from_date, to_date)
    return S.matched_trip_stops(a.trips, a.stop_times, days, a.agency)


def route_service_summary(spark: SparkSession, archive_dir: str, from_date=None, to_date=None) -> DataFrame:
    a = Archive(spark, archive_dir)
    days = S.service_days(a.calendar, a.calendar_dates, from_date, to_date)
    return S.route_service_summary(a.trips, a.stop_times, days)


def timetable_validation(spark: SparkSession, archive_dir: str) -> DataFrame:
    a = Archive(spark, archive_dir)
    return S.timetable_validation(a.trips, a.stop_times, a.routes, a.calendar, a.calendar_dates)


# Snapshots and entities ---------------------------------------------------------------------------

def feed_decode(spark: SparkSession, archive_dir: str) -> DataFrame:
    return G.feed_decode(Archive(spark, archive_dir).payloads)


def header_validate(spark: SparkSession, archive_dir: str) -> DataFrame:
    a = Archive(spark, archive_dir)
    return E.header_validate(a.snapshots, a.entities)


def entity_dedup(spark: SparkSession, archive_dir: str) -> DataFrame:
    return E.entity_dedup(Archive(spark, archive_dir).entities)


def late_snapshots(spark: SparkSession, archive_dir: str) -> DataFrame:
    return E.late_snapshots(Archive(spark, archive_dir).snapshots)


def feed_outages(spark: SparkSession, archive_dir: str, gap_s: int = 300) -> DataFrame:
    return E.feed_outages(Archive(spark, archive_dir).snapshots, gap_s)


def entity_match_keys(spark: SparkSession, archive_dir: str) -> DataFrame:
    return E.entity_match_keys(Archive(spark, archive_dir).entities)


def anchor_stop(spark: SparkSession, archive_dir: str) -> DataFrame:
    return E.anchor_stop(Archive(spark, archive_dir).entities)


def alert_trip_refs(spark: SparkSession, archive_dir: str) -> DataFrame:
    return E.alert_trip_refs(Archive(spark, archive_dir).entities)


def alert_texts(spark: SparkSession, archive_dir: str) -> DataFrame:
    return E.alert_texts(Archive(spark, archive_dir).entities)


def track_changes(spark: SparkSession, archive_dir: str) -> DataFrame:
    return E.track_changes(Archive(spark, archive_dir).entities)


def vehicle_stop_arrivals(spark: SparkSession, archive_dir: str) -> DataFrame:
    return E.vehicle_stop_arrivals(Archive(spark, archive_dir).entities)


def distinct_trains_approx(spark: SparkSession, archive_dir: str) -> DataFrame:
    return E.distinct_trains_approx(Archive(spark, archive_dir).entities)


# Matching -----------------------------------------------------------------------------------------

def _candidates(spark, archive_dir, tier: int) -> DataFrame:
    a = Archive(spark, archive_dir)
    keys = M.trip_update_keys(a.entities)
    found = M.tu_candidates(_tt(a), M.lookups_of(keys)).filter(F.col("tier") == tier).distinct()
    return E.dedup_entities(keys.select(*KEY, "lookup")).join(found, "lookup").select(*MKEY, "trip_id", "stop_index")


def match_exact(spark: SparkSession, archive_dir: str) -> DataFrame:
    return _candidates(spark, archive_dir, 0)


def match_suffix(spark: SparkSession, archive_dir: str) -> DataFrame:
    return _candidates(spark, archive_dir, 1)


def match_trip_updates(spark: SparkSession, archive_dir: str) -> DataFrame:
    a = Archive(spark, archive_dir)
    return M.match_trip_updates(_tt(a), a.entities).select(*MKEY, F.col("rt_trip_id").alias("realtime_trip_id"),
                                                           "matched_trip_id", "method")


def match_vehicle_positions(spark: SparkSession, archive_dir: str) -> DataFrame:
    a = Archive(spark, archive_dir)
    return M.match_vehicle_positions(_tt(a), a.entities).select(
        *MKEY, F.col("rt_trip_id").alias("realtime_trip_id"), "matched_trip_id", "method")


def _aligned(a: Archive, tt: M.Timetable | None = None) -> DataFrame:
    return M.aligned_trip_updates(tt or _tt(a), a.entities)


def _updates(a: Archive) -> DataFrame:
    return R.aligned_updates(_aligned(a))


def align_stop_updates(spark: SparkSession, archive_dir: str) -> DataFrame:
    return _updates(Archive(spark, archive_dir)).select(*MKEY, "stu_pos", "stop_id", "aligned_index",
                                                        "stop_sequence")


def stop_delays(spark: SparkSession, archive_dir: str) -> DataFrame:
    return _updates(Archive(spark, archive_dir)).select(*MKEY, "stu_pos", "arrival_delay", "departure_delay",
                                                        "schedule_relationship")


def trip_delay(spark: SparkSession, archive_dir: str, now=None) -> DataFrame:
    a = Archive(spark, archive_dir)
    tt = _tt(a)
    aligned = M.aligned_trip_updates(tt, a.entities, snapshots=a.snapshots)
    return (M.with_trip_delay(aligned, a.snapshots, now)
            .select(*MKEY, "trip_delay.delay", "trip_delay.stu_pos", "trip_delay.kind", "trip_delay.source"))


def _rewritten(a: Archive, tt: M.Timetable) -> DataFrame:
    return M.rewritten_trips(M.match_trip_updates(tt, a.entities), M.match_vehicle_positions(tt, a.entities))


def trip_id_rewrite(spark: SparkSession, archive_dir: str) -> DataFrame:
    a = Archive(spark, archive_dir)
    rows = _rewritten(a, _tt(a))
    # An entity carrying both a trip update and a vehicle position reports the trip update's rewrite.
    pick = F.struct((F.col("kind") != "trip_update").alias("_rank"), "trip_id", "schedule_relationship",
                    "vehicle_id")
    return (rows.groupBy(*MKEY).agg(F.min(pick).alias("r"))
            .select(*MKEY, "r.trip_id", "r.schedule_relationship", "r.vehicle_id"))


def match_stats(spark: SparkSession, archive_dir: str) -> DataFrame:
    a = Archive(spark, archive_dir)
    tt = _tt(a)
    return R.match_stats(M.match_trip_updates(tt, a.entities), M.match_vehicle_positions(tt, a.entities))


def stop_match_stats(spark: SparkSession, archive_dir: str) -> DataFrame:
    return R.stop_match_stats(_aligned(Archive(spark, archive_dir)))


def match_feed(spark: SparkSession, archive_dir: str) -> DataFrame:
    a = Archive(spark, archive_dir)
    return P.match_feed(_tt(a), a.entities, a.snapshots)


def suffix_ambiguity(spark: SparkSession, archive_dir: str) -> DataFrame:
    a = Archive(spark, archive_dir)
    refs = (a.entities.select(F.explode(F.array("trip_update.trip", "vehicle.trip")).alias("t"))
            .select("t.route_id", "t.trip_id"))
    return R.suffix_ambiguity(_tt(a), refs)


# Cancellations ------------------------------------------------------------------------------------

def replacement_periods(spark: SparkSession, archive_dir: str) -> DataFrame:
    a = Archive(spark, archive_dir)
    return C.replacement_periods(a.snapshots, a.entities)


def runs_in_period(spark: SparkSession, archive_dir: str) -> DataFrame:
    a = Archive(spark, archive_dir)
    return C.runs_in_period(_tt(a), C.replacement_periods(a.snapshots, a.entities))


def present_trip_ids(spark: SparkSession, archive_dir: str) -> DataFrame:
    a = Archive(spark, archive_dir)
    return C.present_trip_ids(_rewritten(a, _tt(a)))


def missing_runs(spark: SparkSession, archive_dir: str) -> DataFrame:
    a = Archive(spark, archive_dir)
    tt = _tt(a)
    return C.missing_runs(tt, C.replacement_periods(a.snapshots, a.entities), C.present_trip_ids(_rewritten(a, tt)))


def _missing_counts(a: Archive, tt: M.Timetable) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Replacement periods, present trip IDs and the number of missing runs, each written once."""
    periods = materialize(C.replacement_periods(a.snapshots, a.entities), "periods")
    present = materialize(C.present_trip_ids(_rewritten(a, tt)), "present-trips")
    return periods, present, materialize(C.missing_counts(tt, periods, present), "missing-counts")


def cancellation_guard(spark: SparkSession, archive_dir: str, limit: int = C.CANCEL_LIMIT) -> DataFrame:
    a = Archive(spark, archive_dir)
    return C.cancellation_guard(_missing_counts(a, _tt(a))[2], limit)


def canceled_entities(spark: SparkSession, archive_dir: str, limit: int = C.CANCEL_LIMIT) -> DataFrame:
    a = Archive(spark, archive_dir)
    tt = _tt(a)
    return C.canceled_entities(C.applied_cancellations(tt, *_missing_counts(a, tt), limit))


def cancellations_by_route(spark: SparkSession, archive_dir: str) -> DataFrame:
    a = Archive(spark, archive_dir)
    return C.cancellations_by_route(_missing_counts(a, _tt(a))[2])


def assemble_feed(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Cancellations and matched entities of every valid snapshot, without restoring from history."""
    a = Archive(spark, archive_dir)
    return P.normalize(_tt(a), a.snapshots, a.entities, history=None)


# Stop history ---------------------------------------------------------------------------------------

def stop_observations(spark: SparkSession, archive_dir: str) -> DataFrame:
    a = Archive(spark, archive_dir)
    return H.stop_observations(a.entities, a.snapshots)


def history_upsert(spark: SparkSession, archive_dir: str) -> DataFrame:
    a = Archive(spark, archive_dir)
    return H.history_upsert(a.history, H.stop_observations(a.entities, a.snapshots))


def history_expire(spark: SparkSession, archive_dir: str, now=None, max_age: int = H.MAX_AGE) -> DataFrame:
    return H.history_expire(Archive(spark, archive_dir).history, now, max_age)


def expired_count(spark: SparkSession, archive_dir: str, now=None, max_age: int = H.MAX_AGE) -> DataFrame:
    return H.expired_count(Archive(spark, archive_dir).history, now, max_age)


def write_history(spark: SparkSession, archive_dir: str, table_dir: str, max_age: int | None = None) -> DataFrame:
    """Merges the archive's observations into a history table that others read meanwhile, and returns it.

    A new table starts from the archive's ``stop_history``. With ``max_age`` observations that
    are older than the newest one by more seconds leave the table.
    """
    a = Archive(spark, archive_dir)
    table = VersionedTable(spark, table_dir, schemas.HISTORY)
    merged = H.history_upsert(table.read() if table.exists() else a.history, H.stop_observations(a.entities, a.snapshots))
    if max_age is not None:
        merged = H.history_expire(materialize(merged, "merged-history"), max_age=max_age)
    table.replace(merged)
    return table.read()


def history_lookup(spark: SparkSession, archive_dir: str) -> DataFrame:
    a = Archive(spark, archive_dir)
    return H.history_lookup(a.history, a.entities)


def restore_stop_events(spark: SparkSession, archive_dir: str) -> DataFrame:
    a = Archive(spark, archive_dir)
    return H.restore_stop_events(a.history, a.entities, a.snapshots)


def restore_missing_stop_list(spark: SparkSession, archive_dir: str) -> DataFrame:
    a = Archive(spark, archive_dir)
    return H.restore_missing_stop_list(a.history, a.entities, a.snapshots)


# Whole feeds ------------------------------------------------------------------------------------------

def all_snapshots(a: Archive) -> tuple[DataFrame, DataFrame]:
    """Snapshots and entities of the archive tables plus those decoded from landed files.

    Files are decoded once. A snapshot that the tables hold already is not taken from a file.
    """
    decoded = materialize(G.decode_payloads(a.payloads), "landed")
    decoded = decoded.join(a.snapshots.select(*E.SNAPSHOT_KEY), E.SNAPSHOT_KEY, "left_anti")
    snaps = a.snapshots.unionByName(G.decoded_snapshots(decoded))
    ents = a.entities.unionByName(G.decoded_entities(decoded))
    return snaps, ents


def normalize_feed(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Decoded, restored, matched and cancelled entities of every valid snapshot and retained version."""
    a = Archive(spark, archive_dir)
    snaps, ents = all_snapshots(a)
    return P.normalize(_tt(a), snaps, ents, history=a.history)


def feed_export(spark: SparkSession, archive_dir: str) -> DataFrame:
    """The encoded message of every normalized snapshot per version, with its size and content tag.

    Messages that lack a required field are left out; ``encode_feeds`` tells which and why.
    """
    a = Archive(spark, archive_dir)
    assembled = P.normalize(_tt(a), a.snapshots, a.entities, history=None)
    encoded = G.encode_feeds(P.feed_messages(assembled, a.snapshots))
    return encoded.where(F.col("payload").isNotNull()).select(
        "feed_name", "snapshot_id", "schedule_digest", "payload",
        F.octet_length("payload").cast("long").alias("size_bytes"), F.sha2("payload", 256).alias("etag"))


def latest_feed(spark: SparkSession, archive_dir: str) -> DataFrame:
    a = Archive(spark, archive_dir)
    ok = E.valid_snapshots(a.snapshots, a.entities)
    newest = ok.groupBy("feed_name").agg(F.max_by(F.struct("snapshot_id", "feed_ts"), "snapshot_id").alias("s"))
    counts = (a.entities.select("feed_name", "snapshot_id", "entity_pos").distinct()
              .groupBy("feed_name", "snapshot_id").agg(F.count(F.lit(1)).alias("entity_count")))
    per_feed = (newest.select("feed_name", "s.snapshot_id", "s.feed_ts")
                .join(counts, ["feed_name", "snapshot_id"], "left")
                .withColumn("entity_count", F.coalesce("entity_count", F.lit(0)).cast("long")))
    return (V.with_versions(per_feed, a.fetches)
            .select("feed_name", "schedule_digest", "snapshot_id", "feed_ts", "entity_count"))


def write_normalized(spark: SparkSession, archive_dir: str, out_dir: str) -> dict:
    """Runs the batch job and writes its tables under ``out_dir``.

    Writes ``snapshots`` and ``entities`` decoded from landed files, ``rejected``
    files, the normalized ``feed`` partitioned by version, the encoded
    ``messages`` and the ``published`` table of the newest output per feed and
    version, a ``VersionedTable`` that stays readable while it is replaced. A feed and version
    without a valid new output keeps the one published before. Returns the paths written.
    """
    with work_scope(spark):
        return _write_normalized(spark, archive_dir, out_dir)


def _write_normalized(spark: SparkSession, archive_dir: str, out_dir: str) -> dict:
    a = Archive(spark, archive_dir)
    decoded = G.decode_payloads(a.payloads).join(a.snapshots.select(*E.SNAPSHOT_KEY), E.SNAPSHOT_KEY, "left_anti")
    paths = {name: f"{out_dir.rstrip('/')}/{name}" for name in
             ("snapshots", "entities", "rejected", "feed", "messages", "published")}
    G.decoded_snapshots(decoded).write.mode("overwrite").parquet(paths["snapshots"])
    G.decoded_entities(decoded).write.mode("overwrite").parquet(paths["entities"])
    G.rejected_payloads(decoded).write.mode("overwrite").parquet(paths["rejected"])
    snaps = a.snapshots.unionByName(spark.read.parquet(paths["snapshots"]))
    ents = a.entities.unionByName(spark.read.parquet(paths["entities"]))
    assembled = P.normalize(_tt(a), snaps, ents, history=a.history)
    assembled.write.mode("overwrite").partitionBy("schedule_digest").parquet(paths["feed"])
    # The schema is given, since version names such as 012345 would be read back as numbers.
    feed = spark.read.schema(assembled.schema).parquet(paths["feed"])
    landed = a.payloads.join(spark.read.parquet(paths["snapshots"]).select(*E.SNAPSHOT_KEY), E.SNAPSHOT_KEY, "left_semi")
    G.encode_feeds(P.feed_messages(feed, snaps, landed)).write.mode("overwrite").parquet(paths["messages"])
    counts = feed.groupBy(*C.GROUP_KEY).agg(F.count(F.lit(1)).alias("entity_count"))
    newest = materialize(P.publish_latest(spark.read.schema(G.ENCODED).parquet(paths["messages"]), snaps)
                         .join(counts, C.GROUP_KEY).withColumn("published_at", F.current_timestamp())
                         .to(StructType.fromDDL(P.PUBLISHED)), "published")
    published = VersionedTable(spark, paths["published"], P.PUBLISHED)
    published.replace(newest.unionByName(published.read().join(newest, ["feed_name", "schedule_digest"], "left_anti")))
    return paths


def published_feeds(spark: SparkSession, archive_dir: str, out_dir: str | None = None) -> DataFrame:
    """Publishes every feed with ``write_normalized`` and returns the published table."""
    paths = write_normalized(spark, archive_dir, out_dir or new_work_dir(spark, "published"))
    return VersionedTable(spark, paths["published"], P.PUBLISHED).read().select(
        "feed_name", "schedule_digest", "snapshot_id", "entity_count", "payload", "etag", "size_bytes",
        F.col("published_at").alias("modified_at"))


# Audits -------------------------------------------------------------------------------------------------

def performed_stop_times(spark: SparkSession, archive_dir: str) -> DataFrame:
    a = Archive(spark, archive_dir)
    tt = _tt(a)
    snaps, ents = all_snapshots(a)
    return A.performed_stop_times(tt, M.match_trip_updates(tt, ents), M.aligned_trip_updates(tt, ents, snapshots=snaps))


def waiting_times(spark: SparkSession, archive_dir: str) -> DataFrame:
    performed = materialize(performed_stop_times(spark, archive_dir), "performed-stops")
    return A.waiting_times(_tt(Archive(spark, archive_dir)), performed)


def alert_history(spark: SparkSession, archive_dir: str) -> DataFrame:
    snaps, ents = all_snapshots(Archive(spark, archive_dir))
    return A.alert_history(ents, E.valid_snapshots(snaps, ents))


def arrival_prediction_error(spark: SparkSession, archive_dir: str, step: int = A.PREDICTION_STEP) -> DataFrame:
    snaps, ents = all_snapshots(Archive(spark, archive_dir))
    return A.arrival_prediction_error(ents, snaps, step)


def restore_report(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Restored times per accepted snapshot and retained version; restoring does not depend on the version."""
    a = Archive(spark, archive_dir)
    snaps, ents = all_snapshots(a)
    counts = A.restored_counts(a.history, ents, snaps, E.valid_snapshots(snaps, ents))
    return V.with_versions(counts, a.fetches).select(*E.SNAPSHOT_KEY, "schedule_digest", "arrivals_restored",
                                                     "departures_restored")


def canceled_run_history(spark: SparkSession, archive_dir: str) -> DataFrame:
    a = Archive(spark, archive_dir)
    tt = _tt(a)
    snaps, ents = all_snapshots(a)
    # Narrow rows, read for the presence test and again for the reports.
    rewritten = materialize(M.rewritten_trips(M.match_trip_updates(tt, ents), M.match_vehicle_positions(tt, ents)),
                            "matched-runs")
    periods = materialize(C.replacement_periods(snaps, ents), "periods")
    present = materialize(C.present_trip_ids(rewritten), "present-trips")
    counts = materialize(C.missing_counts(tt, periods, present), "missing-counts")
    return A.canceled_run_history(C.applied_cancellations(tt, periods, present, counts), rewritten)


# Reports ------------------------------------------------------------------------------------------------

def delay_by_route_hour(spark: SparkSession, archive_dir: str) -> DataFrame:
    a = Archive(spark, archive_dir)
    tt = _tt(a)
    return R.delay_by_route_hour(_aligned(a, tt), tt.timezones)


def stop_delay_quantiles(spark: SparkSession, archive_dir: str) -> DataFrame:
    return R.stop_delay_quantiles(_aligned(Archive(spark, archive_dir)))


def on_time_share(spark: SparkSession, archive_dir: str, early: int = R.EARLY, late: int = R.LATE) -> DataFrame:
    return R.on_time_share(_aligned(Archive(spark, archive_dir)), early, late)


def segment_delay_growth(spark: SparkSession, archive_dir: str) -> DataFrame:
    return R.segment_delay_growth(_aligned(Archive(spark, archive_dir)))


def unmatched_trip_ids_top(spark: SparkSession, archive_dir: str, k: int = R.TOP_K) -> DataFrame:
    a = Archive(spark, archive_dir)
    return R.unmatched_trip_ids_top(M.match_trip_updates(_tt(a), a.entities), k)


def run_coverage(spark: SparkSession, archive_dir: str) -> DataFrame:
    a = Archive(spark, archive_dir)
    tt = _tt(a)
    runs = S.timetabled_runs(tt.trips, tt.days, tt.frequencies)
    trips = F.explode(F.array("trip_update.trip.start_date", "vehicle.trip.start_date"))
    from headway.functions.gtfs import parse_yyyymmdd
    dates = a.entities.select(trips.alias("d")).select(parse_yyyymmdd("d").alias("start_date"))
    return R.run_coverage(M.match_trip_updates(tt, a.entities), runs, dates)
