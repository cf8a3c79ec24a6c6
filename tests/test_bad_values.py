"""One bad value spoils one row and no more. All identifiers and files here are made up for the tests."""

from __future__ import annotations

from headway.functions.gtfs import gtfs_seconds
from headway.operators.versions import feed_catalog, retained_digest_list


def test_times_with_any_white_space_and_absurd_hours(spark):
    rows = spark.createDataFrame([("\t08:00:00 ",), ("999999999:00:00",), ("25:01:02\r\n",), ("",), (None,)], "t string")
    assert [r[0] for r in rows.select(gtfs_seconds("t")).collect()] == [28800, None, 90062, None, None]


def test_versions_of_every_timetable_feed_are_kept(spark):
    fetches = spark.sql("""SELECT * FROM VALUES
        (1L, 'a', TIMESTAMP '2026-01-01', 200, '111111ff'), (2L, 'b', TIMESTAMP '2026-01-02', 200, '222222ff'),
        (3L, 'b', TIMESTAMP '2026-01-03', 500, NULL) AS t(fetch_id, schedule_feed_name, fetched_at, http_status, content_sha256)""")
    assert retained_digest_list(fetches) == ["111111", "222222"]
    feeds = spark.createDataFrame([("x",), ("x",)], "feed_name string")
    assert {r.schedule_digest for r in feed_catalog(fetches, feeds).collect()} == {"111111", "222222"}
