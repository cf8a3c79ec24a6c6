-- Runs, stop visits and the service span per version, route and service date.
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
    SELECT schedule_digest, trip_id, trim(arrival_time) AS a, trim(departure_time) AS d FROM timetable_stop_times),
secs AS (
    SELECT schedule_digest, trip_id,
           CASE WHEN regexp_full_match(a, '([0-9]+):([0-5][0-9]):([0-5][0-9])')
                THEN CAST(regexp_extract(a, '^([0-9]+)', 1) AS INTEGER) * 3600
                   + CAST(regexp_extract(a, ':([0-9]+):', 1) AS INTEGER) * 60
                   + CAST(regexp_extract(a, ':([0-9]+)$', 1) AS INTEGER) END AS arrival_sec,
           CASE WHEN regexp_full_match(d, '([0-9]+):([0-5][0-9]):([0-5][0-9])')
                THEN CAST(regexp_extract(d, '^([0-9]+)', 1) AS INTEGER) * 3600
                   + CAST(regexp_extract(d, ':([0-9]+):', 1) AS INTEGER) * 60
                   + CAST(regexp_extract(d, ':([0-9]+)$', 1) AS INTEGER) END AS departure_sec
    FROM st),
per_trip AS (
    SELECT schedule_digest, trip_id, count(*) AS visits, min(departure_sec) AS first_dep, max(arrival_sec) AS last_arr
    FROM secs GROUP BY 1, 2),
runs AS (
    SELECT DISTINCT t.schedule_digest, t.route_id, t.trip_id, d.service_date
    FROM timetable_trips t JOIN days d ON d.schedule_digest = t.schedule_digest AND d.service_id = t.service_id)
SELECT r.schedule_digest, r.route_id, r.service_date, count(*) AS runs, coalesce(sum(p.visits), 0)::BIGINT AS stop_visits,
       min(p.first_dep)::INTEGER AS first_departure_sec, max(p.last_arr)::INTEGER AS last_arrival_sec
FROM runs r LEFT JOIN per_trip p ON p.schedule_digest = r.schedule_digest AND p.trip_id = r.trip_id
GROUP BY 1, 2, 3
