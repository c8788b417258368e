-- Every distinct flight with the weather at its origin and hour; nothing imputed.
WITH f AS (SELECT DISTINCT row_id, carrier, origin, dest, time_hour,
                  CASE WHEN isnan(arr_delay) THEN NULL ELSE arr_delay END AS arr_delay FROM flights),
w AS (SELECT DISTINCT origin, time_hour, temp, dewp, humid, wind_dir, wind_speed, wind_gust, precip, pressure, visib
      FROM weather)
SELECT f.row_id, f.carrier, f.origin, f.dest, f.time_hour, f.arr_delay, w.temp, w.dewp, w.humid, w.wind_dir,
       w.wind_speed, w.wind_gust, w.precip, w.pressure, w.visib
FROM f LEFT JOIN w ON w.origin = f.origin AND w.time_hour = f.time_hour
