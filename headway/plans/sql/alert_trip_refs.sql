-- The trips named by each alert's informed entities, with their list position.
WITH ents AS (
    SELECT * FROM feed_entities WHERE alert IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY feed_name, snapshot_id, entity_pos) = 1)
SELECT feed_name, snapshot_id, entity_pos, CAST(i - 1 AS INTEGER) AS ie_pos,
       alert.informed_entity[i].trip.route_id AS route_id, alert.informed_entity[i].trip.trip_id AS trip_id
FROM ents, unnest(range(1, len(alert.informed_entity) + 1)) AS r(i)
WHERE alert.informed_entity[i].trip IS NOT NULL
