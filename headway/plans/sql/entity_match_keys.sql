-- Kind, trip keys and key status of every distinct entity.
WITH ents AS (
    SELECT * FROM feed_entities
    QUALIFY row_number() OVER (PARTITION BY feed_name, snapshot_id, entity_pos) = 1),
k AS (
    SELECT feed_name, snapshot_id, entity_pos,
           CASE WHEN trip_update IS NOT NULL THEN 'trip_update' WHEN vehicle IS NOT NULL THEN 'vehicle'
                WHEN alert IS NOT NULL THEN 'alert' ELSE 'none' END AS kind,
           CASE WHEN trip_update IS NOT NULL THEN trip_update.trip WHEN vehicle IS NOT NULL THEN vehicle.trip END AS t
    FROM ents),
d AS (
    SELECT *, CASE WHEN regexp_full_match(t.start_date, '[0-9]{8}')
                   THEN try_strptime(t.start_date, '%Y%m%d')::DATE END AS sd FROM k)
SELECT feed_name, snapshot_id, entity_pos, kind, t.route_id AS route_id, t.trip_id AS trip_id, sd AS start_date,
       CASE WHEN kind NOT IN ('trip_update', 'vehicle') THEN 'not_matchable'
            WHEN t IS NULL THEN 'no_trip'
            WHEN t.trip_id IS NULL OR t.trip_id = '' THEN 'no_trip_id'
            WHEN t.route_id IS NULL OR t.route_id = '' THEN 'no_route'
            WHEN sd IS NULL THEN 'bad_date'
            ELSE 'ok' END AS status
FROM d
