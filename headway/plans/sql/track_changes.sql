-- Stop updates with both tracks given, and how many changed track, per route and stop.
WITH ents AS (
    SELECT * FROM feed_entities WHERE trip_update IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY feed_name, snapshot_id, entity_pos) = 1),
u AS (
    SELECT trip_update.trip.route_id AS route_id, unnest(trip_update.stop_time_update) AS u FROM ents)
SELECT route_id, u.stop_id AS stop_id, count(*) AS n,
       count(*) FILTER (WHERE trim(u.ext.scheduled_track) <> trim(u.ext.actual_track)) AS changed
FROM u WHERE u.ext.scheduled_track IS NOT NULL AND u.ext.actual_track IS NOT NULL
GROUP BY 1, 2
