-- Per successful download: import the first download of a digest, skip the later ones.
WITH ok AS (
    SELECT fetch_id, schedule_feed_name, fetched_at, lower(substr(content_sha256, 1, 6)) AS schedule_digest
    FROM timetable_fetches WHERE http_status = 200 AND content_sha256 IS NOT NULL)
SELECT fetch_id, schedule_feed_name, fetched_at, schedule_digest,
       CASE WHEN row_number() OVER (PARTITION BY schedule_feed_name, schedule_digest ORDER BY fetched_at, fetch_id) = 1
            THEN 'import' ELSE 'skip' END AS action
FROM ok
