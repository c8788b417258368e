-- The condition summary within each departure airport (four rows per airport).
WITH c AS (
  SELECT origin, 'normal' AS condition, (is_precip = 0 AND low_vis = 0 AND high_wind = 0) AS hit, arr_delay FROM model_table
  UNION ALL SELECT origin, 'is_precip', is_precip = 1, arr_delay FROM model_table
  UNION ALL SELECT origin, 'low_vis', low_vis = 1, arr_delay FROM model_table
  UNION ALL SELECT origin, 'high_wind', high_wind = 1, arr_delay FROM model_table)
SELECT origin, condition, CAST(sum(CASE WHEN hit THEN 1 ELSE 0 END) AS BIGINT) AS n,
       avg(CASE WHEN hit THEN arr_delay END) AS mean_delay
FROM c GROUP BY origin, condition
