-- First and last report of each train stopped at each stop.
WITH ents AS (
    SELECT * FROM feed_entities WHERE vehicle IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY feed_name, snapshot_id, entity_pos) = 1)
SELECT feed_name, vehicle.trip.trip_id AS trip_id, vehicle.trip.start_date AS start_date,
       vehicle.stop_id AS stop_id, min(vehicle.timestamp) AS first_seen, max(vehicle.timestamp) AS last_seen,
       count(*) AS reports
FROM ents
WHERE vehicle.current_status = 1 AND vehicle.timestamp IS NOT NULL
  AND coalesce(vehicle.trip.trip_id, '') <> '' AND coalesce(vehicle.trip.start_date, '') <> ''
  AND coalesce(vehicle.stop_id, '') <> ''
GROUP BY 1, 2, 3, 4
