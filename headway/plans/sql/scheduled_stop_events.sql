-- Every stop visit of every dated run, with absolute scheduled instants (local noon minus 12 h plus the stop time).
WITH cal AS (
    SELECT DISTINCT schedule_digest, service_id, monday, tuesday, wednesday, thursday, friday, saturday, sunday,
           try_strptime(start_date, '%Y%m%d')::DATE AS s, try_strptime(end_date, '%Y%m%d')::DATE AS e
    FROM timetable_calendar),
weekly AS (
    SELECT schedule_digest, service_id, d::DATE AS service_date,
           [sunday, monday, tuesday, wednesday, thursday, friday, saturday] AS flags
    FROM cal, unnest(generate_series(s::TIMESTAMP, e::TIMESTAMP, INTERVAL 1 DAY)) AS g(d)
    WHERE s <= e),
ex AS (
    SELECT DISTINCT schedule_digest, service_id, try_strptime(date, '%Y%m%d')::DATE AS service_date, exception_type
    FROM timetable_calendar_dates),
days AS (
    SELECT DISTINCT schedule_digest, service_id, service_date FROM (
        SELECT schedule_digest, service_id, service_date FROM weekly WHERE flags[dayofweek(service_date) + 1] = 1
        UNION
        SELECT schedule_digest, service_id, service_date FROM ex WHERE exception_type = 1 AND service_date IS NOT NULL
    ) d
    WHERE NOT EXISTS (SELECT 1 FROM ex r WHERE r.exception_type = 2 AND r.schedule_digest = d.schedule_digest
                      AND r.service_id = d.service_id AND r.service_date = d.service_date)),
st AS (
    SELECT schedule_digest, trip_id, stop_id, stop_sequence,
           CAST(rank() OVER (PARTITION BY schedule_digest, trip_id ORDER BY stop_sequence) - 1 AS INTEGER) AS stop_index,
           trim(arrival_time) AS a, trim(departure_time) AS d
    FROM timetable_stop_times),
stops AS (
    SELECT schedule_digest, trip_id, stop_id, stop_sequence, stop_index,
           CASE WHEN regexp_full_match(a, '([0-9]+):([0-5][0-9]):([0-5][0-9])')
                THEN CAST(regexp_extract(a, '^([0-9]+)', 1) AS INTEGER) * 3600
                   + CAST(regexp_extract(a, ':([0-9]+):', 1) AS INTEGER) * 60
                   + CAST(regexp_extract(a, ':([0-9]+)$', 1) AS INTEGER) END AS arrival_sec,
           CASE WHEN regexp_full_match(d, '([0-9]+):([0-5][0-9]):([0-5][0-9])')
                THEN CAST(regexp_extract(d, '^([0-9]+)', 1) AS INTEGER) * 3600
                   + CAST(regexp_extract(d, ':([0-9]+):', 1) AS INTEGER) * 60
                   + CAST(regexp_extract(d, ':([0-9]+)$', 1) AS INTEGER) END AS departure_sec
    FROM st),
tz AS (SELECT schedule_digest, min(agency_timezone) AS zone FROM timetable_agency GROUP BY 1),
origins AS (
    SELECT d.schedule_digest, d.service_id, d.service_date,
           CAST(epoch(timezone(tz.zone, d.service_date + INTERVAL 12 HOUR)) AS BIGINT) - 43200 AS origin
    FROM days d JOIN tz ON tz.schedule_digest = d.schedule_digest)
SELECT s.schedule_digest, o.service_date, t.route_id, s.trip_id, s.stop_id, s.stop_sequence, s.stop_index,
       o.origin + s.arrival_sec AS t_arrival, o.origin + s.departure_sec AS t_departure,
       EXISTS (SELECT 1 FROM timetable_frequencies f
               WHERE f.schedule_digest = s.schedule_digest AND f.trip_id = s.trip_id) AS is_frequency
FROM stops s
JOIN (SELECT DISTINCT schedule_digest, trip_id, route_id, service_id FROM timetable_trips) t
  ON t.schedule_digest = s.schedule_digest AND t.trip_id = s.trip_id
JOIN origins o ON o.schedule_digest = t.schedule_digest AND o.service_id = t.service_id
