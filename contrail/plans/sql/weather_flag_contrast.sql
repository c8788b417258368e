-- Per weather flag: rows set, share, mean delay when set and when that flag is unset.
WITH f AS (
  SELECT 'is_precip' AS flag, is_precip AS v, arr_delay FROM model_table
  UNION ALL SELECT 'low_vis', low_vis, arr_delay FROM model_table
  UNION ALL SELECT 'high_wind', high_wind, arr_delay FROM model_table)
SELECT flag, CAST(sum(CASE WHEN v = 1 THEN 1 ELSE 0 END) AS BIGINT) AS n_set,
       100.0 * sum(CASE WHEN v = 1 THEN 1 ELSE 0 END) / count(*) AS share_pct,
       avg(CASE WHEN v = 1 THEN arr_delay END) AS mean_set, avg(CASE WHEN v = 0 THEN arr_delay END) AS mean_unset
FROM f GROUP BY flag HAVING sum(CASE WHEN v = 1 THEN 1 ELSE 0 END) > 0
