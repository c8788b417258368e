-- Nine defect counts of the raw flight feed; all but the first two over distinct flights.
WITH d AS (SELECT DISTINCT row_id, arr_delay, sched_dep_time, time_hour FROM flights),
c AS (SELECT
  (SELECT count(*) FROM flights) AS stored_rows,
  (SELECT count(DISTINCT row_id) FROM flights) AS distinct_flights,
  count(*) FILTER (WHERE arr_delay IS NULL) AS null_delay,
  count(*) FILTER (WHERE isnan(arr_delay)) AS nan_delay,
  count(*) FILTER (WHERE arr_delay IS NOT NULL AND NOT isnan(arr_delay) AND (arr_delay <= -120 OR arr_delay >= 600)) AS out_of_range_delay,
  count(*) FILTER (WHERE sched_dep_time IS NULL) AS null_sched_dep_time,
  count(*) FILTER (WHERE sched_dep_time IS NOT NULL AND (sched_dep_time // 100 > 23 OR sched_dep_time % 100 > 59)) AS bad_sched_dep_time,
  count(*) FILTER (WHERE time_hour IS NULL) AS null_time_hour
  FROM d)
SELECT "check", CAST(n AS BIGINT) AS n FROM (
  SELECT 'stored_rows' AS "check", stored_rows AS n FROM c
  UNION ALL SELECT 'distinct_flights', distinct_flights FROM c
  UNION ALL SELECT 'repeated_deliveries', stored_rows - distinct_flights FROM c
  UNION ALL SELECT 'null_delay', null_delay FROM c
  UNION ALL SELECT 'nan_delay', nan_delay FROM c
  UNION ALL SELECT 'out_of_range_delay', out_of_range_delay FROM c
  UNION ALL SELECT 'null_sched_dep_time', null_sched_dep_time FROM c
  UNION ALL SELECT 'bad_sched_dep_time', bad_sched_dep_time FROM c
  UNION ALL SELECT 'null_time_hour', null_time_hour FROM c)
