-- Count and mean delay per (origin, dep_hour) over distinct flights with an in-range delay.
WITH f AS (SELECT DISTINCT row_id, origin, sched_dep_time, time_hour, arr_delay FROM flights
           WHERE arr_delay IS NOT NULL AND NOT isnan(arr_delay) AND arr_delay > -120 AND arr_delay < 600)
SELECT origin, CAST(least(greatest(coalesce(trunc(sched_dep_time / 100), hour(time_hour), 0), 0), 23) AS INTEGER) AS dep_hour,
       CAST(count(*) AS BIGINT) AS n, avg(arr_delay) AS mean_delay
FROM f GROUP BY ALL
