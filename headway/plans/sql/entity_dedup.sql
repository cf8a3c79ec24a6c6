-- One row per entity key with its ID and how many landed rows carried it.
SELECT feed_name, snapshot_id, entity_pos, any_value(id) AS id, count(*) AS copies
FROM feed_entities GROUP BY feed_name, snapshot_id, entity_pos
