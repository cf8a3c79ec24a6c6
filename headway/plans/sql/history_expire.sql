-- Stored rows observed within three hours of the newest stored observation.
SELECT trip_id, start_date, stop_id, observed_ts, arrival_time, arrival_delay, departure_time, departure_delay
FROM stop_history
WHERE observed_ts >= (SELECT max(observed_ts) FROM stop_history) - 10800
