-- Dates each service of each timetable version runs: weekly pattern, plus added dates, minus removed dates.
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
    FROM timetable_calendar_dates)
SELECT DISTINCT schedule_digest, service_id, service_date FROM (
    SELECT schedule_digest, service_id, service_date FROM weekly WHERE flags[dayofweek(service_date) + 1] = 1
    UNION
    SELECT schedule_digest, service_id, service_date FROM ex WHERE exception_type = 1 AND service_date IS NOT NULL
) d
WHERE NOT EXISTS (SELECT 1 FROM ex r WHERE r.exception_type = 2 AND r.schedule_digest = d.schedule_digest
                  AND r.service_id = d.service_id AND r.service_date = d.service_date)
