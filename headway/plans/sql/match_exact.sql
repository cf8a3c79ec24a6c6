-- Exact-ID stop events at each trip update's anchor stop, per retained version.
WITH cal AS (
    SELECT DISTINCT schedule_digest, service_id, monday, tuesday, wednesday, thursday, friday, saturday, sunday,
           try_strptime(start_date, '%Y%m%d')::DATE AS s, try_strptime(end_date, '%Y%m%d')::DATE AS e
    FROM timetable_calendar),
weekly AS (
    SELECT schedule_digest, service_id, d::DATE AS service_date,
           [sunday, monday, tuesday, wednesday, thursday, friday, saturday] AS flags
    FROM cal, unnest(generate_series(s::TIMESTAMP, e::TIMESTAMP, INTERVAL 1 DAY)) AS g(d)
    WHERE s <= e),
ex AS (
    SELECT DISTINCT schedule_digest, service_id, try_strptime(date, '%Y%m%d')::DATE AS service_date, exception_type
    FROM timetable_calendar_dates),
days AS (
    SELECT DISTINCT schedule_digest, service_id, service_date FROM (
        SELECT schedule_digest, service_id, service_date FROM weekly WHERE flags[dayofweek(service_date) + 1] = 1
        UNION
        SELECT schedule_digest, service_id, service_date FROM ex WHERE exception_type = 1 AND service_date IS NOT NULL
    ) d
    WHERE NOT EXISTS (SELECT 1 FROM ex r WHERE r.exception_type = 2 AND r.schedule_digest = d.schedule_digest
                      AND r.service_id = d.service_id AND r.service_date = d.service_date)),
st AS (
    SELECT schedule_digest, trip_id, stop_id, stop_sequence,
           CAST(rank() OVER (PARTITION BY schedule_digest, trip_id ORDER BY stop_sequence) - 1 AS INTEGER) AS stop_index,
           trim(arrival_time) AS a, trim(departure_time) AS d
    FROM timetable_stop_times),
stops AS (
    SELECT schedule_digest, trip_id, stop_id, stop_sequence, stop_index,
           CASE WHEN regexp_full_match(a, '([0-9]+):([0-5][0-9]):([0-5][0-9])')
                THEN CAST(regexp_extract(a, '^([0-9]+)', 1) AS INTEGER) * 3600
                   + CAST(regexp_extract(a, ':([0-9]+):', 1) AS INTEGER) * 60
                   + CAST(regexp_extract(a, ':([0-9]+)$', 1) AS INTEGER) END AS arrival_sec,
           CASE WHEN regexp_full_match(d, '([0-9]+):([0-5][0-9]):([0-5][0-9])')
                THEN CAST(regexp_extract(d, '^([0-9]+)', 1) AS INTEGER) * 3600
                   + CAST(regexp_extract(d, ':([0-9]+):', 1) AS INTEGER) * 60
                   + CAST(regexp_extract(d, ':([0-9]+)$', 1) AS INTEGER) END AS departure_sec
    FROM st),
versions AS (
    SELECT schedule_feed_name, lower(substr(content_sha256, 1, 6)) AS schedule_digest, min(fetched_at) AS imported_at
    FROM timetable_fetches WHERE http_status = 200 AND content_sha256 IS NOT NULL GROUP BY 1, 2),
retained AS (
    SELECT schedule_digest FROM versions
    QUALIFY row_number() OVER (PARTITION BY schedule_feed_name ORDER BY imported_at DESC, schedule_digest) <= 4),
runnable AS (
    SELECT DISTINCT t.schedule_digest, t.trip_id, t.route_id, t.service_id FROM timetable_trips t
    WHERE t.schedule_digest IN (SELECT schedule_digest FROM retained)
      AND NOT EXISTS (SELECT 1 FROM timetable_frequencies f
                      WHERE f.schedule_digest = t.schedule_digest AND f.trip_id = t.trip_id)),
ents AS (
    SELECT * FROM feed_entities
    QUALIFY row_number() OVER (PARTITION BY feed_name, snapshot_id, entity_pos) = 1),
tu AS (
    SELECT feed_name, snapshot_id, entity_pos, trip_update.trip.route_id AS route_id,
           trip_update.trip.trip_id AS rt_trip_id,
           CASE WHEN regexp_full_match(trip_update.trip.start_date, '[0-9]{8}')
                THEN try_strptime(trip_update.trip.start_date, '%Y%m%d')::DATE END AS start_date,
           trip_update.stop_time_update[list_position(list_transform(trip_update.stop_time_update,
                                                      lambda u: u.stop_id IS NOT NULL), true)] AS anchor
    FROM ents WHERE trip_update IS NOT NULL),
look AS (
    SELECT feed_name, snapshot_id, entity_pos, route_id, rt_trip_id, start_date,
           anchor.stop_id AS anchor_stop_id, anchor.stop_sequence AS anchor_seq
    FROM tu
    WHERE coalesce(route_id, '') <> '' AND coalesce(rt_trip_id, '') <> '' AND start_date IS NOT NULL
      AND coalesce(anchor.stop_id, '') <> ''),
cand AS (
    SELECT l.feed_name, l.snapshot_id, l.entity_pos, l.anchor_seq, r.schedule_digest, r.trip_id, s.stop_index,
           CASE WHEN r.trip_id = l.rt_trip_id THEN 0 ELSE 1 END AS tier
    FROM look l
    JOIN runnable r ON r.route_id = l.route_id
         AND (r.trip_id = l.rt_trip_id OR right(r.trip_id, length(l.rt_trip_id) + 1) = '_' || l.rt_trip_id)
    JOIN days d ON d.schedule_digest = r.schedule_digest AND d.service_id = r.service_id
         AND d.service_date = l.start_date
    JOIN stops s ON s.schedule_digest = r.schedule_digest AND s.trip_id = r.trip_id AND s.stop_id = l.anchor_stop_id
    WHERE l.anchor_seq IS NULL OR s.stop_sequence = l.anchor_seq)
SELECT DISTINCT feed_name, snapshot_id, entity_pos, schedule_digest, trip_id, stop_index FROM cand WHERE tier = 0
