-- Median of each measure per (origin, month, dep_hour) over kept flights joined to weather.
WITH f AS (SELECT DISTINCT row_id, month, origin, time_hour, sched_dep_time FROM flights
           WHERE arr_delay IS NOT NULL AND NOT isnan(arr_delay)),
w AS (SELECT DISTINCT origin, time_hour, temp, dewp, humid, wind_dir, wind_speed, wind_gust, precip, pressure, visib
      FROM weather),
j AS (SELECT f.origin, f.month,
             CAST(least(greatest(coalesce(trunc(f.sched_dep_time / 100), hour(f.time_hour), 0), 0), 23) AS INTEGER) AS dep_hour,
             w.* EXCLUDE (origin, time_hour)
      FROM f LEFT JOIN w ON w.origin = f.origin AND w.time_hour = f.time_hour)
SELECT origin, month, dep_hour, median(temp) AS temp, median(dewp) AS dewp, median(humid) AS humid,
       median(wind_dir) AS wind_dir, median(wind_speed) AS wind_speed, median(wind_gust) AS wind_gust,
       median(precip) AS precip, median(pressure) AS pressure, median(visib) AS visib
FROM j GROUP BY origin, month, dep_hour
