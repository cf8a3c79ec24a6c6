-- One row per translation of each alert's header and description text.
WITH ents AS (
    SELECT * FROM feed_entities WHERE alert IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY feed_name, snapshot_id, entity_pos) = 1),
f AS (
    SELECT feed_name, snapshot_id, entity_pos, 'header' AS field, alert.header_text.translation AS tr FROM ents
    UNION ALL
    SELECT feed_name, snapshot_id, entity_pos, 'description', alert.description_text.translation FROM ents)
SELECT feed_name, snapshot_id, entity_pos, field, CAST(i - 1 AS INTEGER) AS tr_pos, tr[i].language AS language,
       tr[i].text AS text, CAST(length(tr[i].text) AS INTEGER) AS n_chars
FROM f, unnest(range(1, len(tr) + 1)) AS r(i)
