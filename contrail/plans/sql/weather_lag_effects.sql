-- Mean delay with and without each weather flag one and two hours before departure; nothing imputed.
WITH w AS (SELECT DISTINCT * FROM weather),
measured AS (
  SELECT l.lag_hours, m.arr_delay,
         CASE WHEN NOT isnan(w.precip) THEN w.precip > 0 END AS is_precip,
         CASE WHEN NOT isnan(w.visib) THEN w.visib < 3 END AS low_vis,
         CASE WHEN NOT isnan(w.wind_speed) THEN w.wind_speed >= 15 END AS high_wind
  FROM model_table m CROSS JOIN (VALUES (1), (2)) AS l(lag_hours)
  JOIN w ON w.origin = m.origin AND w.time_hour = m.time_hour - to_hours(l.lag_hours)
),
long AS (
  SELECT lag_hours, arr_delay, 'is_precip' AS flag, is_precip AS is_set FROM measured
  UNION ALL SELECT lag_hours, arr_delay, 'low_vis', low_vis FROM measured
  UNION ALL SELECT lag_hours, arr_delay, 'high_wind', high_wind FROM measured
),
grid AS (SELECT * FROM (VALUES (1), (2)) AS l(lag_hours) CROSS JOIN (VALUES ('is_precip'), ('low_vis'), ('high_wind')) AS f(flag))
SELECT g.lag_hours, g.flag, count(*) FILTER (l.is_set) AS n_set, count(*) FILTER (NOT l.is_set) AS n_unset,
       avg(l.arr_delay) FILTER (l.is_set) AS mean_set, avg(l.arr_delay) FILTER (NOT l.is_set) AS mean_unset,
       avg(l.arr_delay) FILTER (l.is_set) - avg(l.arr_delay) FILTER (NOT l.is_set) AS effect
FROM grid g LEFT JOIN long l ON l.lag_hours = g.lag_hours AND l.flag = g.flag
GROUP BY g.lag_hours, g.flag
