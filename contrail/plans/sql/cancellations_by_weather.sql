-- Flights, cancellations and diversions by the weather at departure; conditions may overlap.
WITH f AS (SELECT DISTINCT row_id, origin, time_hour, dep_time, arr_delay IS NULL OR isnan(arr_delay) AS lost FROM flights),
w AS (SELECT DISTINCT * FROM weather),
j AS (
  SELECT f.lost, f.dep_time, CASE WHEN NOT isnan(w.precip) THEN w.precip END AS precip,
         CASE WHEN NOT isnan(w.visib) THEN w.visib END AS visib, CASE WHEN NOT isnan(w.wind_speed) THEN w.wind_speed END AS wind_speed
  FROM f LEFT JOIN w ON w.origin = f.origin AND w.time_hour = f.time_hour
),
flagged AS (
  SELECT *, coalesce(precip > 0, false) AS is_precip, coalesce(visib < 3, false) AS low_vis, coalesce(wind_speed >= 15, false) AS high_wind,
         precip IS NOT NULL AND visib IS NOT NULL AND wind_speed IS NOT NULL AS known
  FROM j
),
met AS (
  SELECT 'is_precip' AS condition, lost, dep_time FROM flagged WHERE is_precip
  UNION ALL SELECT 'low_vis', lost, dep_time FROM flagged WHERE low_vis
  UNION ALL SELECT 'high_wind', lost, dep_time FROM flagged WHERE high_wind
  UNION ALL SELECT 'normal', lost, dep_time FROM flagged WHERE known AND NOT (is_precip OR low_vis OR high_wind)
  UNION ALL SELECT 'unknown', lost, dep_time FROM flagged WHERE NOT known AND NOT (is_precip OR low_vis OR high_wind)
)
SELECT c.condition, count(m.condition) AS n, count(*) FILTER (m.lost AND m.dep_time IS NULL) AS n_cancelled,
       count(*) FILTER (m.lost AND m.dep_time IS NOT NULL) AS n_diverted,
       CASE WHEN count(m.condition) > 0 THEN 100.0 * count(*) FILTER (m.lost AND m.dep_time IS NULL) / count(m.condition) END AS pct_cancelled
FROM (VALUES ('is_precip'), ('low_vis'), ('high_wind'), ('normal'), ('unknown')) AS c(condition)
LEFT JOIN met m ON m.condition = c.condition
GROUP BY c.condition
