-- One row per condition with off-peak and peak mean delay; an empty cell shows 0.
WITH names(condition) AS (VALUES ('normal'), ('is_precip'), ('low_vis'), ('high_wind')),
c AS (
  SELECT 'normal' AS condition, is_peak, arr_delay FROM model_table WHERE is_precip = 0 AND low_vis = 0 AND high_wind = 0
  UNION ALL SELECT 'is_precip', is_peak, arr_delay FROM model_table WHERE is_precip = 1
  UNION ALL SELECT 'low_vis', is_peak, arr_delay FROM model_table WHERE low_vis = 1
  UNION ALL SELECT 'high_wind', is_peak, arr_delay FROM model_table WHERE high_wind = 1)
SELECT n.condition, coalesce(avg(CASE WHEN c.is_peak = 0 THEN c.arr_delay END), 0.0) AS offpeak_mean,
       coalesce(avg(CASE WHEN c.is_peak = 1 THEN c.arr_delay END), 0.0) AS peak_mean
FROM names n LEFT JOIN c ON c.condition = n.condition GROUP BY n.condition
