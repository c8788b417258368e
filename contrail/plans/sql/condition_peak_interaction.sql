-- Conditions crossed with peak and off-peak hours; empty cells give no row.
WITH c AS (
  SELECT 'normal' AS condition, is_peak, arr_delay FROM model_table WHERE is_precip = 0 AND low_vis = 0 AND high_wind = 0
  UNION ALL SELECT 'is_precip', is_peak, arr_delay FROM model_table WHERE is_precip = 1
  UNION ALL SELECT 'low_vis', is_peak, arr_delay FROM model_table WHERE low_vis = 1
  UNION ALL SELECT 'high_wind', is_peak, arr_delay FROM model_table WHERE high_wind = 1)
SELECT condition, is_peak, CAST(count(*) AS BIGINT) AS n, avg(arr_delay) AS mean_delay FROM c GROUP BY condition, is_peak
