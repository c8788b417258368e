-- Kept flights left-joined to the distinct weather row at their origin and hour, before imputation.
WITH f AS (SELECT DISTINCT row_id, origin, time_hour FROM flights
           WHERE arr_delay IS NOT NULL AND NOT isnan(arr_delay)),
w AS (SELECT DISTINCT origin, time_hour, temp, dewp, humid, wind_dir, wind_speed, wind_gust, precip, pressure, visib
      FROM weather)
SELECT f.row_id, f.origin, f.time_hour, w.origin IS NOT NULL AS matched, w.temp, w.dewp, w.humid, w.wind_dir,
       w.wind_speed, w.wind_gust, w.precip, w.pressure, w.visib
FROM f LEFT JOIN w ON w.origin = f.origin AND w.time_hour = f.time_hour
