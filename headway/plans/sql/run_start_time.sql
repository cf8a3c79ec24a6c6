-- Each trip's start time of day: the departure at its lowest stop_sequence, hours taken modulo 24.
WITH first AS (
    SELECT schedule_digest, trip_id, departure_time AS dep
    FROM timetable_stop_times
    QUALIFY row_number() OVER (PARTITION BY schedule_digest, trip_id ORDER BY stop_sequence) = 1),
secs AS (
    SELECT schedule_digest, trip_id, trim(dep) AS d FROM first),
parsed AS (
    SELECT schedule_digest, trip_id,
           CASE WHEN regexp_full_match(d, '([0-9]+):([0-5][0-9]):([0-5][0-9])')
                THEN (CAST(regexp_extract(d, '^([0-9]+)', 1) AS BIGINT) * 3600
                      + CAST(regexp_extract(d, ':([0-9]+):', 1) AS BIGINT) * 60
                      + CAST(regexp_extract(d, ':([0-9]+)$', 1) AS BIGINT)) % 86400 END AS s
    FROM secs)
SELECT schedule_digest, trip_id,
       CASE WHEN s IS NOT NULL THEN printf('%02d:%02d:%02d', s // 3600, (s % 3600) // 60, s % 60) END AS start_time
FROM parsed
