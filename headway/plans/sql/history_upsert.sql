-- The stored history merged with every archived observation: newest row per (trip, date, stop).
WITH ents AS (
    SELECT * FROM feed_entities
    QUALIFY row_number() OVER (PARTITION BY feed_name, snapshot_id, entity_pos) = 1),
tu AS (
    SELECT e.snapshot_id, e.entity_pos, e.trip_update.trip.trip_id AS trip_id,
           CASE WHEN regexp_full_match(e.trip_update.trip.start_date, '[0-9]{8}')
                THEN try_strptime(e.trip_update.trip.start_date, '%Y%m%d')::DATE END AS start_date,
           coalesce(nullif(e.trip_update.timestamp, 0), s.feed_ts) AS observed_ts,
           e.trip_update.stop_time_update AS stus
    FROM ents e LEFT JOIN feed_snapshots s ON s.feed_name = e.feed_name AND s.snapshot_id = e.snapshot_id
    WHERE e.trip_update IS NOT NULL),
u AS (SELECT tu.*, i, stus[i] AS u FROM tu, unnest(range(1, len(stus) + 1)) AS r(i)),
obs AS (
    SELECT trip_id, start_date, u.stop_id AS stop_id, observed_ts,
           nullif(u.arrival.time, 0) AS arrival_time,
           CASE WHEN nullif(u.arrival.time, 0) IS NULL THEN nullif(u.arrival.delay, 0) END AS arrival_delay,
           nullif(u.departure.time, 0) AS departure_time,
           CASE WHEN nullif(u.departure.time, 0) IS NULL THEN nullif(u.departure.delay, 0) END AS departure_delay,
           1 AS src, snapshot_id, entity_pos, i AS stu_pos
    FROM u
    WHERE trip_id IS NOT NULL AND trip_id <> '' AND start_date IS NOT NULL AND u.stop_id IS NOT NULL
      AND u.stop_id <> '' AND observed_ts IS NOT NULL),
allrows AS (
    SELECT trip_id, start_date, stop_id, observed_ts, arrival_time, arrival_delay, departure_time, departure_delay,
           0 AS src, NULL::BIGINT AS snapshot_id, NULL::INTEGER AS entity_pos, NULL::BIGINT AS stu_pos
    FROM stop_history
    UNION ALL SELECT * FROM obs)
SELECT trip_id, start_date, stop_id, observed_ts, arrival_time, arrival_delay, departure_time, departure_delay
FROM allrows
QUALIFY row_number() OVER (PARTITION BY trip_id, start_date, stop_id
                           ORDER BY observed_ts DESC, src DESC, snapshot_id DESC, entity_pos DESC, stu_pos DESC) = 1
