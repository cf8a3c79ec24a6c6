-- Gaps of more than 300 s between consecutive distinct header times of a feed.
WITH t AS (SELECT DISTINCT feed_name, feed_ts FROM feed_snapshots WHERE feed_ts IS NOT NULL),
p AS (SELECT feed_name, feed_ts, lag(feed_ts) OVER (PARTITION BY feed_name ORDER BY feed_ts) AS prev FROM t)
SELECT feed_name, prev AS outage_start, feed_ts AS outage_end, feed_ts - prev AS gap
FROM p WHERE feed_ts - prev > 300
