-- The first stop update of each trip update that carries a stop ID.
WITH ents AS (
    SELECT * FROM feed_entities WHERE trip_update IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY feed_name, snapshot_id, entity_pos) = 1),
a AS (
    SELECT feed_name, snapshot_id, entity_pos, trip_update.stop_time_update AS stus,
           list_position(list_transform(trip_update.stop_time_update, lambda u: u.stop_id IS NOT NULL), true) AS p
    FROM ents)
SELECT feed_name, snapshot_id, entity_pos, CAST(p - 1 AS INTEGER) AS anchor_pos,
       stus[p].stop_id AS anchor_stop_id, stus[p].stop_sequence AS anchor_stop_sequence
FROM a
