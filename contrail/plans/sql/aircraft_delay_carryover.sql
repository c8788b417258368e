-- Delays per carrier by how late the same aircraft's previous flight of the day arrived.
WITH f AS (
  SELECT DISTINCT row_id, carrier, upper(trim(tailnum, ' ')) AS aircraft, year, month, day, hour, minute, arr_delay
  FROM flights
  WHERE NOT isnan(arr_delay) AND arr_delay > -120 AND arr_delay < 600 AND trim(tailnum, ' ') <> ''
),
p AS (
  SELECT carrier, arr_delay, lag(arr_delay) OVER (PARTITION BY aircraft, year, month, day ORDER BY hour, minute, row_id) AS before
  FROM f
)
SELECT carrier, CASE WHEN before IS NULL THEN 'none' WHEN before < 0 THEN 'early' WHEN before > 60 THEN 'severe' ELSE 'moderate' END AS previous,
       count(*) AS n, avg(arr_delay) AS mean_delay, 100.0 * avg(CASE WHEN arr_delay > 60 THEN 1.0 ELSE 0.0 END) AS pct_severe
FROM p GROUP BY 1, 2
