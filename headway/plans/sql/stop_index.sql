-- Each stop row numbered from zero by stop_sequence within its trip and version.
SELECT schedule_digest, trip_id, stop_sequence, stop_id,
       CAST(rank() OVER (PARTITION BY schedule_digest, trip_id ORDER BY stop_sequence) - 1 AS INTEGER) AS stop_index
FROM timetable_stop_times
