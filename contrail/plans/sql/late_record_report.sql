-- Per scheduled departure date: flights, flights recorded more than a day late, largest lag in hours.
WITH f AS (SELECT DISTINCT row_id, time_hour, recorded_at FROM flights WHERE time_hour IS NOT NULL),
l AS (SELECT CAST(time_hour AS DATE) AS flight_date,
             (epoch_us(recorded_at) - epoch_us(time_hour)) / 3.6e9 AS lag_hours FROM f)
SELECT flight_date, CAST(count(*) AS BIGINT) AS n, CAST(count(*) FILTER (WHERE lag_hours > 24) AS BIGINT) AS n_late,
       max(lag_hours) AS max_lag_hours
FROM l GROUP BY flight_date
