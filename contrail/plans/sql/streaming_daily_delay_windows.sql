-- Daily event-time windows of delay per origin over distinct flights with an in-range delay.
WITH f AS (SELECT DISTINCT row_id, origin, time_hour, arr_delay FROM flights
           WHERE arr_delay IS NOT NULL AND NOT isnan(arr_delay) AND arr_delay > -120 AND arr_delay < 600
             AND time_hour IS NOT NULL)
SELECT origin, date_trunc('day', time_hour) AS window_start, CAST(count(*) AS BIGINT) AS n,
       avg(arr_delay) AS mean_delay, max(arr_delay) AS max_delay
FROM f GROUP BY ALL
