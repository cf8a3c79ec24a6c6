-- Stored observations of each run that a snapshot's trip updates mention, sorted by stop.
WITH runs AS (
    SELECT DISTINCT feed_name, snapshot_id, trip_update.trip.trip_id AS trip_id,
           CASE WHEN regexp_full_match(trip_update.trip.start_date, '[0-9]{8}')
                THEN try_strptime(trip_update.trip.start_date, '%Y%m%d')::DATE END AS start_date
    FROM feed_entities WHERE trip_update IS NOT NULL),
stored AS (
    SELECT DISTINCT ON (trip_id, start_date, stop_id) * FROM stop_history)
SELECT r.feed_name, r.snapshot_id, r.trip_id, r.start_date,
       list_sort(list({'stop_id': h.stop_id, 'observed_ts': h.observed_ts, 'arrival_time': h.arrival_time,
                       'departure_time': h.departure_time})) AS stored
FROM runs r JOIN stored h ON h.trip_id = r.trip_id AND h.start_date = r.start_date
WHERE r.trip_id IS NOT NULL AND r.trip_id <> '' AND r.start_date IS NOT NULL
GROUP BY 1, 2, 3, 4
