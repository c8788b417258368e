-- Per measure: values missing after the join, filled by group median, by column median, and left missing.
WITH f AS (SELECT DISTINCT row_id, month, origin, time_hour, sched_dep_time FROM flights
           WHERE arr_delay IS NOT NULL AND NOT isnan(arr_delay)),
w AS (SELECT DISTINCT origin, time_hour, temp, dewp, humid, wind_dir, wind_speed, wind_gust, precip, pressure, visib
      FROM weather),
j AS (SELECT f.origin, f.month,
             CAST(least(greatest(coalesce(trunc(f.sched_dep_time / 100), hour(f.time_hour), 0), 0), 23) AS INTEGER) AS dep_hour,
             w.* EXCLUDE (origin, time_hour)
      FROM f LEFT JOIN w ON w.origin = f.origin AND w.time_hour = f.time_hour),
l AS (SELECT origin, month, dep_hour, 'temp' AS measure, temp AS v FROM j
      UNION ALL SELECT origin, month, dep_hour, 'dewp' AS measure, dewp AS v FROM j
      UNION ALL SELECT origin, month, dep_hour, 'humid' AS measure, humid AS v FROM j
      UNION ALL SELECT origin, month, dep_hour, 'wind_dir' AS measure, wind_dir AS v FROM j
      UNION ALL SELECT origin, month, dep_hour, 'wind_speed' AS measure, wind_speed AS v FROM j
      UNION ALL SELECT origin, month, dep_hour, 'wind_gust' AS measure, wind_gust AS v FROM j
      UNION ALL SELECT origin, month, dep_hour, 'precip' AS measure, precip AS v FROM j
      UNION ALL SELECT origin, month, dep_hour, 'pressure' AS measure, pressure AS v FROM j
      UNION ALL SELECT origin, month, dep_hour, 'visib' AS measure, visib AS v FROM j),
g AS (SELECT origin, month, dep_hour, measure, count(v) AS have FROM l GROUP BY ALL),
m AS (SELECT l.measure, l.v, g.have FROM l JOIN g USING (origin, month, dep_hour, measure)),
c AS (SELECT measure, count(*) FILTER (WHERE v IS NULL) AS missing,
             count(*) FILTER (WHERE v IS NULL AND have > 0) AS filled_group,
             count(*) FILTER (WHERE v IS NULL AND have = 0) AS remaining,
             count(*) FILTER (WHERE v IS NOT NULL OR have > 0) AS after_group
      FROM m GROUP BY measure)
SELECT measure, CAST(missing AS BIGINT) AS missing, CAST(filled_group AS BIGINT) AS filled_group,
       CAST(CASE WHEN after_group > 0 THEN remaining ELSE 0 END AS BIGINT) AS filled_global,
       CAST(CASE WHEN after_group > 0 THEN 0 ELSE remaining END AS BIGINT) AS still_missing
FROM c
