-- Snapshots whose header time is older than that of a snapshot that arrived earlier in the same feed.
WITH w AS (
    SELECT feed_name, snapshot_id, feed_ts,
           max(feed_ts) OVER (PARTITION BY feed_name ORDER BY snapshot_id
                              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest_before
    FROM feed_snapshots)
SELECT feed_name, snapshot_id, feed_ts, newest_before, newest_before - feed_ts AS lag_s
FROM w WHERE feed_ts < newest_before
