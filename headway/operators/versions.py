"""Timetable versions: naming downloads, retention and the (feed, version) catalog.

A version is named by the first six hex digits of its archive's SHA-256. It is
imported at its first successful download; later downloads of the same content
are skipped. Only the newest ``max_versions`` versions are kept, and every
realtime feed is processed against each of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from headway.functions.gtfs import digest_of

MAX_VERSIONS = 4


def successful_fetches(fetches: DataFrame) -> DataFrame:
    """Downloads with content: HTTP 200 and a hash."""
    return (fetches
            .filter((F.col("http_status") == 200) & F.col("content_sha256").isNotNull())
            .withColumn("schedule_digest", digest_of("content_sha256")))


def version_changes(fetches: DataFrame) -> DataFrame:
    """Per successful download: ``import`` for the first one of a digest, else ``skip``."""
    first = Window.partitionBy("schedule_feed_name", "schedule_digest").orderBy("fetched_at", "fetch_id")
    return (successful_fetches(fetches)
            .withColumn("action", F.when(F.row_number().over(first) == 1, "import").otherwise("skip"))
            .select("fetch_id", "schedule_feed_name", "fetched_at", "schedule_digest", "action"))


def versions(fetches: DataFrame) -> DataFrame:
    """One row per (timetable feed, digest) with ``imported_at``, its first successful download."""
    return (successful_fetches(fetches)
            .groupBy("schedule_feed_name", "schedule_digest")
            .agg(F.min("fetched_at").alias("imported_at")))


def version_retention(fetches: DataFrame, max_versions: int = MAX_VERSIONS) -> DataFrame:
    """Ranks versions newest first per timetable feed; the first ``max_versions`` are retained.

    The ranking window runs over the version list, which has one row per imported
    archive and stays tiny whatever the size of the timetables.
    """
    newest = Window.partitionBy("schedule_feed_name").orderBy(F.desc("imported_at"), F.asc("schedule_digest"))
    return (versions(fetches)
            .withColumn("rank", F.row_number().over(newest))
            .withColumn("retained", F.col("rank") <= max_versions)
            .select("schedule_feed_name", "schedule_digest", "imported_at", "rank", "retained"))


def retained_versions(fetches: DataFrame, max_versions: int = MAX_VERSIONS) -> DataFrame:
    """The retained versions only: at most ``max_versions`` rows per timetable feed.

    That bound is what makes it safe to broadcast this table into the large joins.
    """
    return (version_retention(fetches, max_versions)
            .filter("retained")
            .select("schedule_feed_name", "schedule_digest", "imported_at"))


def feed_registry(feed_names: DataFrame, fetches: DataFrame) -> DataFrame:
    """Pairs each realtime feed with every timetable feed of the archive: both lists are short."""
    return feed_names.select("feed_name").distinct().join(
        F.broadcast(fetches.select("schedule_feed_name").distinct()), F.lit(True))


def retained_digest_list(fetches: DataFrame, max_versions: int = MAX_VERSIONS) -> list[str]:
    """Digests of the retained versions of every timetable feed, newest first within a feed.

    The list has at most ``max_versions`` entries per timetable feed whatever the size of the
    archive, so it is resolved once per job and then used as literals: version
    filters reach the Parquet scans (and prune partitions of version-partitioned
    tables), and the fan-out to versions is a narrow explode instead of a join.
    """
    ranked = (version_retention(fetches, max_versions).filter("retained")
              .orderBy("schedule_feed_name", "rank").select("schedule_digest").collect())
    return list(dict.fromkeys(r[0] for r in ranked))


def with_versions(df: DataFrame, fetches: DataFrame, max_versions: int = MAX_VERSIONS,
                  digests: list[str] | None = None) -> DataFrame:
    """Pairs every row of a realtime DataFrame with every retained timetable version.

    Each row gets one copy per retained digest; ``digests`` may be passed when the caller resolved them already.
    """
    digests = retained_digest_list(fetches, max_versions) if digests is None else digests
    versions_ = F.array(*[F.lit(d) for d in digests]).cast("array<string>")
    return df.withColumn("schedule_digest", F.explode(versions_))


def feed_catalog(fetches: DataFrame, feed_names: DataFrame, max_versions: int = MAX_VERSIONS) -> DataFrame:
    """The (realtime feed, retained version) pairs for which output is produced."""
    kept = retained_versions(fetches, max_versions)
    return (feed_registry(feed_names, fetches)
            .join(F.broadcast(kept), "schedule_feed_name")
            .select("feed_name", "schedule_digest", "imported_at",
                    F.date_format(F.to_utc_timestamp("imported_at", F.current_timezone()),
                                  "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("imported_at_iso")))


def version_fanout(entities: DataFrame, fetches: DataFrame, max_versions: int = MAX_VERSIONS) -> DataFrame:
    """One row per distinct entity key and retained version, with the entity ID."""
    keyed = entities.select("feed_name", "snapshot_id", "entity_pos", "id").dropDuplicates(
        ["feed_name", "snapshot_id", "entity_pos"])
    return (with_versions(keyed, fetches, max_versions)
            .select("feed_name", "snapshot_id", "entity_pos", "schedule_digest", "id"))


def version_diff_trips(trips: DataFrame, stop_times: DataFrame, fetches: DataFrame) -> DataFrame:
    """Compares each version with its predecessor by realtime trip suffix.

    A suffix is the text after the first ``_`` of a timetable trip ID. It is
    ``added`` or ``removed`` when only one side has it, and ``retimed`` when the
    sorted list of (first departure text, stop count) of its trips differs.
    Versions are ordered by their first successful download.
    """
    order = Window.partitionBy("schedule_feed_name").orderBy("imported_at", "schedule_digest")
    chain = (versions(fetches)
             .withColumn("previous_digest", F.lag("schedule_digest").over(order))
             .filter(F.col("previous_digest").isNotNull())
             .select("schedule_digest", "previous_digest"))
    per_trip = (stop_times
                .groupBy("schedule_digest", "trip_id")
                .agg(F.count(F.lit(1)).alias("stop_count"),
                     F.min_by("departure_time", "stop_sequence").alias("first_departure")))
    shapes = (trips.select("schedule_digest", "trip_id")
              .filter(F.instr("trip_id", "_") > 0)
              .join(per_trip, ["schedule_digest", "trip_id"], "left")
              .withColumn("trip_suffix", F.expr("substring(trip_id, instr(trip_id, '_') + 1)"))
              .groupBy("schedule_digest", "trip_suffix")
              .agg(F.to_json(F.array_sort(F.collect_list(F.struct(
                  "first_departure", F.coalesce("stop_count", F.lit(0)).alias("stop_count"))))).alias("shape")))
    # The version chain has one row per imported archive, a tiny table.
    cur = shapes.join(F.broadcast(chain), "schedule_digest")
    prev = (shapes.withColumnRenamed("schedule_digest", "previous_digest")
            .withColumnRenamed("shape", "previous_shape")
            .join(F.broadcast(chain), "previous_digest"))
    both = cur.join(prev, ["schedule_digest", "previous_digest", "trip_suffix"], "full_outer")
    change = (F.when(F.col("previous_shape").isNull(), "added")
              .when(F.col("shape").isNull(), "removed")
              .when(F.col("shape") != F.col("previous_shape"), "retimed"))
    return (both.withColumn("change", change)
            .filter(F.col("change").isNotNull())
            .select("schedule_digest", "previous_digest", "trip_suffix", "change"))
