"""Realtime snapshot and entity operators that need no timetable.

Entities are keyed by (feed_name, snapshot_id, entity_pos). A replayed landing
file repeats whole rows, so every job starts from ``dedup_entities``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from headway.functions.gtfs import non_empty, parse_yyyymmdd, trimmed

ENTITY_KEY = ["feed_name", "snapshot_id", "entity_pos"]
SNAPSHOT_KEY = ["feed_name", "snapshot_id"]
# Snapshots per block in the distributed running-maximum scans below.
SCAN_BLOCK = 1 << 12


def dedup_entities(entities: DataFrame) -> DataFrame:
    """One row per entity key; rows sharing a key are identical copies.

    Select the fields that are needed first: what is left of a row gets shuffled.
    """
    return entities.dropDuplicates(ENTITY_KEY)


def entity_dedup(entities: DataFrame) -> DataFrame:
    """Entity keys with their ID and how many input rows carried them."""
    return (entities.groupBy(*ENTITY_KEY)
            .agg(F.first("id").alias("id"), F.count(F.lit(1)).alias("copies")))


def entity_kind() -> F.Column:
    return (F.when(F.col("trip_update").isNotNull(), "trip_update")
            .when(F.col("vehicle").isNotNull(), "vehicle")
            .when(F.col("alert").isNotNull(), "alert")
            .otherwise("none"))


def entity_match_keys(entities: DataFrame) -> DataFrame:
    """Kind, route, trip ID and start date of each entity, with a per-entity key status."""
    kind = entity_kind()
    trip = F.when(kind == "trip_update", F.col("trip_update.trip")).when(kind == "vehicle", F.col("vehicle.trip"))
    narrow = F.when(trip.isNotNull(), F.struct(trip["trip_id"].alias("trip_id"), trip["route_id"].alias("route_id"),
                                               trip["start_date"].alias("start_date")))
    df = dedup_entities(entities.select(*ENTITY_KEY, kind.alias("kind"), narrow.alias("_trip")))
    status = (F.when(~F.col("kind").isin("trip_update", "vehicle"), "not_matchable")
              .when(F.col("_trip").isNull(), "no_trip")
              .when(~non_empty("_trip.trip_id"), "no_trip_id")
              .when(~non_empty("_trip.route_id"), "no_route")
              .when(parse_yyyymmdd("_trip.start_date").isNull(), "bad_date")
              .otherwise("ok"))
    return df.select(*ENTITY_KEY, "kind", F.col("_trip.route_id").alias("route_id"),
                     F.col("_trip.trip_id").alias("trip_id"),
                     parse_yyyymmdd("_trip.start_date").alias("start_date"), status.alias("status"))


def anchor_of(stus) -> F.Column:
    """Position of the first stop time update that carries a stop ID (empty text counts)."""
    return F.array_position(F.transform(stus, lambda u: u["stop_id"].isNotNull()), F.lit(True))


def anchor_stop(entities: DataFrame) -> DataFrame:
    """The stop update that identifies each trip update's run: the first with a stop ID."""
    updates = "trip_update.stop_time_update"
    tu = entities.filter(F.col("trip_update").isNotNull()).select(
        *ENTITY_KEY, F.col(f"{updates}.stop_id").alias("_ids"), F.col(f"{updates}.stop_sequence").alias("_sequences"))
    pos = F.array_position(F.transform("_ids", lambda stop: stop.isNotNull()), F.lit(True))
    at = F.when(pos > 0, pos - 1).cast("int")
    return dedup_entities(tu.select(*ENTITY_KEY, at.alias("anchor_pos"), F.get("_ids", at).alias("anchor_stop_id"),
                                    F.get("_sequences", at).alias("anchor_stop_sequence")))


def reject_reason(has_entities: F.Column) -> F.Column:
    """Why a snapshot with columns ``feed_ts`` and ``ext`` is rejected, or null."""
    return (F.when(F.col("feed_ts").isNull(), "no_timestamp")
            .when(F.col("ext").isNotNull() & ~F.coalesce(F.col("ext.version") == "1.0", F.lit(False)),
                  "bad_extension_version")
            .when(~has_entities, "empty"))


def header_validate(snapshots: DataFrame, entities: DataFrame) -> DataFrame:
    """Accepts or rejects each snapshot on its header and on having entities at all."""
    present = entities.select(*SNAPSHOT_KEY).distinct().withColumn("_has", F.lit(True))
    reason = reject_reason(F.col("_has").isNotNull())
    return (snapshots.select(*SNAPSHOT_KEY, "feed_ts", "ext")
            .join(present, SNAPSHOT_KEY, "left")
            .select(*SNAPSHOT_KEY, reason.alias("reject_reason"))
            .withColumn("valid", F.col("reject_reason").isNull()))


def valid_snapshots(snapshots: DataFrame, entities: DataFrame) -> DataFrame:
    """Snapshots that pass ``header_validate``, with their header columns."""
    ok = header_validate(snapshots, entities).filter("valid").select(*SNAPSHOT_KEY)
    return snapshots.join(ok, SNAPSHOT_KEY, "left_semi")


def running_max_before(df: DataFrame, part: str, order: str, value: str, out: str) -> DataFrame:
    """Adds ``out``: the largest ``value`` of rows with a smaller ``order`` in the same ``part``.

    A feed is one partition key and may hold a large share of all snapshots, so
    the scan is split: block maxima are computed in parallel, a prefix over the
    (few) block maxima is taken per feed, and the running maximum inside each
    block finishes the job. No task sees more than one block of one feed.
    """
    blocked = df.withColumn("_block", F.floor(F.col(order) / SCAN_BLOCK))
    block_max = blocked.groupBy(part, "_block").agg(F.max(value).alias("_bmax"))
    before_block = block_max.withColumn(
        "_prefix", F.max("_bmax").over(Window.partitionBy(part).orderBy("_block")
                                       .rowsBetween(Window.unboundedPreceding, -1))).drop("_bmax")
    inside = Window.partitionBy(part, "_block").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    return (blocked.withColumn("_inside", F.max(value).over(inside))
            .join(before_block, [part, "_block"], "left")
            .withColumn(out, F.greatest("_prefix", "_inside"))
            .drop("_block", "_prefix", "_inside"))


def with_newest_time(snapshots: DataFrame) -> DataFrame:
    """Adds ``newest_ts``: the newest header time among a snapshot and those of its feed before it."""
    times = running_max_before(snapshots.select(*SNAPSHOT_KEY, "feed_ts"), "feed_name", "snapshot_id", "feed_ts", "_before")
    return snapshots.join(times.select(*SNAPSHOT_KEY, F.greatest("feed_ts", "_before").alias("newest_ts")), SNAPSHOT_KEY)


def late_snapshots(snapshots: DataFrame) -> DataFrame:
    """Snapshots whose header time is older than one that arrived before them in the same feed."""
    df = snapshots.select("feed_name", "snapshot_id", "feed_ts")
    scanned = running_max_before(df, "feed_name", "snapshot_id", "feed_ts", "newest_before")
    return (scanned.filter(F.col("feed_ts") < F.col("newest_before"))
            .select("feed_name", "snapshot_id", "feed_ts", "newest_before",
                    (F.col("newest_before") - F.col("feed_ts")).alias("lag_s")))


def feed_outages(snapshots: DataFrame, gap_s: int = 300) -> DataFrame:
    """Gaps between consecutive distinct header times of a feed longer than ``gap_s`` seconds."""
    times = snapshots.filter(F.col("feed_ts").isNotNull()).select("feed_name", "feed_ts").distinct()
    scanned = running_max_before(times, "feed_name", "feed_ts", "feed_ts", "_prev")
    return (scanned.filter(F.col("feed_ts") - F.col("_prev") > gap_s)
            .select("feed_name", F.col("_prev").alias("outage_start"), F.col("feed_ts").alias("outage_end"),
                    (F.col("feed_ts") - F.col("_prev")).alias("gap")))


def alert_trip_refs(entities: DataFrame) -> DataFrame:
    """The trips named by each alert's informed entities, in list order; alerts stay unchanged."""
    al = dedup_entities(entities.filter(F.col("alert").isNotNull()).select(
        *ENTITY_KEY, F.col("alert.informed_entity").alias("informed_entity")))
    return (al.select(*ENTITY_KEY, F.posexplode("informed_entity").alias("ie_pos", "ie"))
            .filter(F.col("ie.trip").isNotNull())
            .select(*ENTITY_KEY, F.col("ie_pos").cast("int").alias("ie_pos"),
                    F.col("ie.trip.route_id").alias("route_id"), F.col("ie.trip.trip_id").alias("trip_id")))


def alert_texts(entities: DataFrame) -> DataFrame:
    """One row per translation of each alert's header and description text."""
    al = dedup_entities(entities).filter(F.col("alert").isNotNull())
    fields = F.array(
        F.struct(F.lit("header").alias("field"), F.col("alert.header_text.translation").alias("tr")),
        F.struct(F.lit("description").alias("field"), F.col("alert.description_text.translation").alias("tr")))
    return (al.select(*ENTITY_KEY, F.explode(fields).alias("f"))
            .select(*ENTITY_KEY, "f.field", F.posexplode("f.tr").alias("tr_pos", "t"))
            .select(*ENTITY_KEY, "field", F.col("tr_pos").cast("int").alias("tr_pos"),
                    F.col("t.language").alias("language"), F.col("t.text").alias("text"),
                    F.char_length("t.text").cast("int").alias("n_chars")))


def track_changes(entities: DataFrame) -> DataFrame:
    """Stop updates whose actual track differs from the scheduled one, per route and stop."""
    tu = dedup_entities(entities.filter(F.col("trip_update").isNotNull()).select(
        *ENTITY_KEY, F.col("trip_update.trip.route_id").alias("route_id"),
        F.arrays_zip(F.col("trip_update.stop_time_update.stop_id").alias("stop_id"),
                     F.col("trip_update.stop_time_update.ext").alias("ext")).alias("updates")))
    stus = tu.select("route_id", F.explode("updates").alias("u"))
    cmp = stus.filter(F.col("u.ext.scheduled_track").isNotNull() & F.col("u.ext.actual_track").isNotNull())
    return (cmp.groupBy("route_id", F.col("u.stop_id").alias("stop_id"))
            .agg(F.count(F.lit(1)).alias("n"),
                 F.count_if(trimmed("u.ext.scheduled_track") != trimmed("u.ext.actual_track")).alias("changed")))


def vehicle_stop_arrivals(entities: DataFrame) -> DataFrame:
    """When each train was first and last reported stopped at each stop."""
    vp = dedup_entities(entities.filter(F.col("vehicle").isNotNull()).select(
        *ENTITY_KEY, F.col("vehicle.trip.trip_id").alias("trip_id"),
        F.col("vehicle.trip.start_date").alias("start_date"), F.col("vehicle.stop_id").alias("stop_id"),
        F.col("vehicle.timestamp").alias("ts"), F.col("vehicle.current_status").alias("status")))
    ok = ((F.col("status") == 1) & F.col("ts").isNotNull() & non_empty("trip_id") & non_empty("start_date")
          & non_empty("stop_id"))
    return (vp.filter(ok).groupBy("feed_name", "trip_id", "start_date", "stop_id")
            .agg(F.min("ts").alias("first_seen"), F.max("ts").alias("last_seen"),
                 F.count(F.lit(1)).alias("reports")))


def distinct_trains_approx(entities: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct realtime trip IDs per feed, route and start date (HyperLogLog++)."""
    trips = F.array(F.col("trip_update.trip"), F.col("vehicle.trip"))
    t = (entities.select("feed_name", F.explode(trips).alias("t"))
         .filter(non_empty("t.trip_id") & non_empty("t.route_id") & non_empty("t.start_date")))
    return (t.groupBy("feed_name", F.col("t.route_id").alias("route_id"), F.col("t.start_date").alias("start_date"))
            .agg(F.approx_count_distinct("t.trip_id", rsd).alias("trains")))
