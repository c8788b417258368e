-- Count and mean delay under normal weather and each (overlapping) adverse condition.
WITH c AS (
  SELECT 'normal' AS condition, (is_precip = 0 AND low_vis = 0 AND high_wind = 0) AS hit, arr_delay FROM model_table
  UNION ALL SELECT 'is_precip', is_precip = 1, arr_delay FROM model_table
  UNION ALL SELECT 'low_vis', low_vis = 1, arr_delay FROM model_table
  UNION ALL SELECT 'high_wind', high_wind = 1, arr_delay FROM model_table)
SELECT condition, CAST(sum(CASE WHEN hit THEN 1 ELSE 0 END) AS BIGINT) AS n, avg(CASE WHEN hit THEN arr_delay END) AS mean_delay
FROM c GROUP BY condition
