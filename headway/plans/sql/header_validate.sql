-- Accept or reject each snapshot on its header time, extension version and having entities.
WITH present AS (SELECT DISTINCT feed_name, snapshot_id FROM feed_entities),
r AS (
    SELECT s.feed_name, s.snapshot_id,
           CASE WHEN s.feed_ts IS NULL THEN 'no_timestamp'
                WHEN s.ext IS NOT NULL AND coalesce(s.ext.version = '1.0', false) = false THEN 'bad_extension_version'
                WHEN p.snapshot_id IS NULL THEN 'empty' END AS reject_reason
    FROM feed_snapshots s LEFT JOIN present p ON p.feed_name = s.feed_name AND p.snapshot_id = s.snapshot_id)
SELECT feed_name, snapshot_id, reject_reason, reject_reason IS NULL AS valid FROM r
