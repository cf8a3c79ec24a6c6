-- Versions ranked newest first by first successful download; the newest four are retained.
WITH v AS (
    SELECT schedule_feed_name, lower(substr(content_sha256, 1, 6)) AS schedule_digest, min(fetched_at) AS imported_at
    FROM timetable_fetches WHERE http_status = 200 AND content_sha256 IS NOT NULL
    GROUP BY 1, 2)
SELECT schedule_feed_name, schedule_digest, imported_at,
       CAST(row_number() OVER (PARTITION BY schedule_feed_name ORDER BY imported_at DESC, schedule_digest) AS INTEGER) AS rank,
       row_number() OVER (PARTITION BY schedule_feed_name ORDER BY imported_at DESC, schedule_digest) <= 4 AS retained
FROM v
