-- Spells of bad weather per airport with their flights, cancellations and delay minutes above the usual.
WITH w AS (SELECT DISTINCT * FROM weather),
h AS (
  SELECT origin, time_hour, coalesce(precip > 0 AND NOT isnan(precip), false) OR coalesce(visib < 3, false)
         OR coalesce(wind_speed >= 15 AND NOT isnan(wind_speed), false) AS bad
  FROM w
),
stepped AS (
  SELECT *, CASE WHEN lag(time_hour) OVER (PARTITION BY origin ORDER BY time_hour) = time_hour - INTERVAL 1 HOUR THEN 0 ELSE 1 END AS starts
  FROM h WHERE bad
),
spells AS (SELECT *, sum(starts) OVER (PARTITION BY origin ORDER BY time_hour) AS spell FROM stepped),
f AS (
  SELECT DISTINCT row_id, origin, time_hour, dep_time IS NULL AND (arr_delay IS NULL OR isnan(arr_delay)) AS cancelled,
         CASE WHEN arr_delay > -120 AND arr_delay < 600 THEN arr_delay END AS delay
  FROM flights
),
usual AS (
  SELECT f.origin, hour(f.time_hour) AS clock, avg(f.delay) AS usual
  FROM f JOIN h ON h.origin = f.origin AND h.time_hour = f.time_hour WHERE NOT h.bad GROUP BY 1, 2
)
SELECT s.origin, min(s.time_hour) AS started, CAST(count(DISTINCT s.time_hour) AS INTEGER) AS hours, count(f.row_id) AS n,
       count(*) FILTER (f.cancelled) AS n_cancelled, coalesce(sum(f.delay - u.usual), 0.0) AS extra_minutes
FROM spells s LEFT JOIN f ON f.origin = s.origin AND f.time_hour = s.time_hour
LEFT JOIN usual u ON u.origin = s.origin AND u.clock = hour(s.time_hour)
GROUP BY s.origin, s.spell
