-- One replacement period per valid snapshot and route, the last entry winning, default bounds filled in.
WITH present AS (SELECT DISTINCT feed_name, snapshot_id FROM feed_entities),
valid AS (
    SELECT s.* FROM feed_snapshots s JOIN present p ON p.feed_name = s.feed_name AND p.snapshot_id = s.snapshot_id
    WHERE s.feed_ts IS NOT NULL AND (s.ext IS NULL OR coalesce(s.ext.version = '1.0', false))),
e AS (
    SELECT feed_name, snapshot_id, feed_ts, i, ext.periods[i] AS p
    FROM valid, unnest(range(1, len(ext.periods) + 1)) AS r(i)),
last AS (
    SELECT feed_name, snapshot_id, p.route_id AS route_id, any_value(feed_ts) AS feed_ts,
           arg_max(p.period, i) AS period
    FROM e WHERE p.route_id IS NOT NULL AND p.route_id <> '' AND p.period IS NOT NULL
    GROUP BY 1, 2, 3)
SELECT feed_name, snapshot_id, route_id,
       CASE WHEN period.start IS NULL THEN feed_ts WHEN period.start = 0 THEN feed_ts - 1800 ELSE period.start END
           AS period_start,
       CASE WHEN period."end" IS NULL OR period."end" = 0 THEN feed_ts + 1800 ELSE period."end" END AS period_end
FROM last
