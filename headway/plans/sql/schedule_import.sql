-- Typed stop-time rows of known trips with route, service, stop index, seconds and the frequency flag.
WITH st AS (
    SELECT *, trim(arrival_time) AS a, trim(departure_time) AS d FROM timetable_stop_times),
typed AS (
    SELECT schedule_digest, trip_id, stop_id, stop_sequence,
           CAST(rank() OVER (PARTITION BY schedule_digest, trip_id ORDER BY stop_sequence) - 1 AS INTEGER) AS stop_index,
           CASE WHEN regexp_full_match(a, '([0-9]+):([0-5][0-9]):([0-5][0-9])')
                THEN CAST(regexp_extract(a, '^([0-9]+)', 1) AS INTEGER) * 3600
                   + CAST(regexp_extract(a, ':([0-9]+):', 1) AS INTEGER) * 60
                   + CAST(regexp_extract(a, ':([0-9]+)$', 1) AS INTEGER) END AS arrival_sec,
           CASE WHEN regexp_full_match(d, '([0-9]+):([0-5][0-9]):([0-5][0-9])')
                THEN CAST(regexp_extract(d, '^([0-9]+)', 1) AS INTEGER) * 3600
                   + CAST(regexp_extract(d, ':([0-9]+):', 1) AS INTEGER) * 60
                   + CAST(regexp_extract(d, ':([0-9]+)$', 1) AS INTEGER) END AS departure_sec
    FROM st)
SELECT t.schedule_digest, t.trip_id, tr.route_id, tr.service_id, t.stop_id, t.stop_sequence, t.stop_index,
       t.arrival_sec, t.departure_sec,
       EXISTS (SELECT 1 FROM timetable_frequencies f
               WHERE f.schedule_digest = t.schedule_digest AND f.trip_id = t.trip_id) AS is_frequency
FROM typed t
JOIN (SELECT DISTINCT schedule_digest, trip_id, route_id, service_id FROM timetable_trips) tr
  ON tr.schedule_digest = t.schedule_digest AND tr.trip_id = t.trip_id
