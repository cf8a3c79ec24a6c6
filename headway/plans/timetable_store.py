"""A store of imported timetable versions that readers can use while it is being refreshed.

Layout below the store folder: ``imports/<id>/<table>`` holds typed tables partitioned by
version, and ``listings/listing=<n>`` names the versions that are available, with row
counts and the import that holds them. A listing is written after all tables that it
names, and readers follow the newest one, so a failed import leaves the earlier
versions as they were.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from headway.operators.schedule import with_seconds
from headway.operators.versions import MAX_VERSIONS, retained_versions
from headway.session import materialize, new_work_dir
from headway.sources import archives, schemas
from headway.sources.tables import TIMETABLE_TABLES, Archive

LISTING = ("schedule_feed_name string, schedule_digest string, imported_at timestamp, table_name string, "
           "row_count bigint, import_id string, listing bigint")
STORED_TABLES = [name for name in TIMETABLE_TABLES if name != "timetable_fetches"]
VERSION_KEY = ["schedule_feed_name", "schedule_digest"]


def all_listings(spark: SparkSession, store_dir: str) -> DataFrame:
    """Every listing that the store has had. Empty for a new store."""
    try:
        return spark.read.schema(LISTING).parquet(f"{store_dir}/listings")
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], LISTING)


def available_versions(spark: SparkSession, store_dir: str) -> DataFrame:
    """The newest listing: one row per available version and table."""
    listings = all_listings(spark, store_dir)
    return listings.filter(F.col("listing") == listings.select(F.max("listing")).scalar())


def typed_table(archive: Archive, name: str, digests: list[str]) -> DataFrame:
    """Rows of the given versions; stop times get their seconds, and those of unknown trips are left out."""
    rows = archive.table(name).filter(F.col("schedule_digest").isin(digests))
    if name != "timetable_stop_times":
        return rows
    trips = archive.trips.select("schedule_digest", "trip_id")
    return with_seconds(rows).join(trips, ["schedule_digest", "trip_id"], "left_semi")


def store_tables(store: str, import_id: str, versions: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """Writes the typed tables of new versions and returns the rows that will list them."""
    listing = None
    for name, typed in tables.items():
        path = f"{store}/imports/{import_id}/{name}"
        typed.write.partitionBy("schedule_digest").parquet(path)
        counts = (versions.sparkSession.read.schema(typed.schema).parquet(path)
                  .groupBy("schedule_digest").agg(F.count(F.lit(1)).alias("row_count")))
        rows = versions.join(counts, "schedule_digest", "left").select(
            *VERSION_KEY, "imported_at", F.lit(name).alias("table_name"),
            F.coalesce("row_count", F.lit(0)).alias("row_count"), F.lit(import_id).alias("import_id"))
        listing = rows if listing is None else listing.unionByName(rows)
    return listing


def timetable_refresh(spark: SparkSession, archive_dir: str, store_dir: str | None = None) -> DataFrame:
    """Imports retained versions that the store lacks, lists what is retained, and returns that list.

    A version is imported once; running again without new downloads writes nothing.
    Versions that are no longer retained leave the listing. Their files stay until the
    owner of the store removes them, so a reader that started earlier can finish.
    """
    store = (store_dir or new_work_dir(spark, "timetables")).rstrip("/")
    archive = Archive(spark, archive_dir)
    before = available_versions(spark, store)
    retained = retained_versions(archive.fetches)
    # Both lists hold a few versions per timetable feed.
    wanted = {tuple(r) for r in retained.select(*VERSION_KEY).collect()}
    listed = {tuple(r) for r in before.select(*VERSION_KEY).distinct().collect()}
    if wanted != listed:
        number = (before.select(F.max("listing")).first()[0] or 0) + 1
        import_id = uuid.uuid4().hex
        digests = sorted({digest for _, digest in wanted - listed})
        kept = before.join(retained.select(*VERSION_KEY), VERSION_KEY, "left_semi").drop("listing")
        added = retained.filter(F.col("schedule_digest").isin(digests)).join(
            kept.select(*VERSION_KEY), VERSION_KEY, "left_anti")
        listing = kept
        if digests:
            listing = kept.unionByName(store_tables(
                store, import_id, added, {name: typed_table(archive, name, digests) for name in STORED_TABLES}))
        listing.coalesce(1).write.parquet(f"{store}/listings/listing={number}")
    return available_versions(spark, store).select(*VERSION_KEY, "imported_at", "table_name", "row_count")


def import_archives(files: DataFrame, store_dir: str, feed_name: str = "timetable", max_versions: int = MAX_VERSIONS) -> DataFrame:
    """Imports published zip archives into the store and reports what each of their files brought.

    ``files`` are archives as ``archives.read_archives`` gives them. One that the store has imported before is
    not opened, and of several equal ones the first by name counts. Its version is listed once all its tables are
    written; the newest ``max_versions`` of the feed stay listed. An archive that can't be read to its end brings nothing
    and is set aside with the problem below ``rejected``. See ``archives.column_report`` for the result.
    """
    spark, store, import_id = files.sparkSession, store_dir.rstrip("/"), uuid.uuid4().hex
    before = available_versions(spark, store)
    # One name for each version that was ever imported.
    known = all_listings(spark, store).where(F.col("schedule_feed_name") == feed_name).select("schedule_digest").distinct()
    new = files.where(~F.substring(F.sha2("content", 256), 1, 6).isin([r[0] for r in known.collect()]))
    cells = materialize(archives.archive_cells(new), "archive-cells")
    ends = cells.where(F.col("table_name").isNull())
    ends.where(F.col("problem").isNotNull()).select("archive", "schedule_digest", "published_at", "problem").write.parquet(
        f"{store}/rejected/{import_id}")
    readable = ends.where(F.col("problem").isNull()).groupBy("schedule_digest").agg(
        F.min("archive").alias("archive"), F.min("published_at").alias("imported_at"))
    cells = cells.join(F.broadcast(readable.select("archive")), "archive", "left_semi")
    typed = {name: archives.typed_rows(cells, name) for name in STORED_TABLES}
    report = archives.column_report(typed, cells.where(F.col("cells").isNull()).select("archive", "table_name").distinct())
    versions = materialize(readable.select(F.lit(feed_name).alias("schedule_feed_name"), "schedule_digest", "imported_at"),
                           "new-versions")
    if not versions.isEmpty():
        trips = typed["timetable_trips"].select("schedule_digest", "trip_id")
        tables = {name: rows.drop("archive") for name, rows in typed.items()}
        tables["timetable_stop_times"] = with_seconds(tables["timetable_stop_times"]).join(
            trips, ["schedule_digest", "trip_id"], "left_semi")
        listing = before.drop("listing").unionByName(store_tables(store, import_id, versions, tables))
        age = Window.partitionBy("schedule_feed_name").orderBy(F.desc("imported_at"), "schedule_digest")
        kept = listing.withColumn("age", F.dense_rank().over(age)).where(
            (F.col("age") <= max_versions) | (F.col("schedule_feed_name") != feed_name)).drop("age")
        number = (before.select(F.max("listing")).first()[0] or 0) + 1
        kept.coalesce(1).write.parquet(f"{store}/listings/listing={number}")
    return report


def read_version(spark: SparkSession, store_dir: str, name: str, digest: str) -> DataFrame:
    """One table of one available version."""
    found = available_versions(spark, store_dir).filter(
        (F.col("table_name") == name) & (F.col("schedule_digest") == digest)).first()
    if found is None:
        raise LookupError(f"version {digest} is not available in {store_dir}")
    extra = ", arrival_sec int, departure_sec int" if name == "timetable_stop_times" else ""
    return (spark.read.schema(schemas.TABLES[name] + extra)
            .parquet(f"{store_dir}/imports/{found.import_id}/{name}").filter(F.col("schedule_digest") == digest))
