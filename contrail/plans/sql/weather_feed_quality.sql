-- Per origin: stored rows, distinct hours, repeats, uncovered hours of 2013 and missing or implausible measures.
WITH d AS (SELECT DISTINCT * FROM weather),
s AS (SELECT origin, CAST(count(*) AS BIGINT) AS stored_rows, CAST(count(DISTINCT time_hour) AS BIGINT) AS distinct_hours
      FROM weather GROUP BY origin),
q AS (SELECT origin, count(*) AS distinct_rows,
             count(DISTINCT time_hour) FILTER (WHERE year(time_hour) = 2013) AS hours_2013,
             CAST(count(*) FILTER (WHERE wind_gust IS NULL) AS BIGINT) AS null_gust,
             CAST(count(*) FILTER (WHERE pressure IS NULL) AS BIGINT) AS null_pressure,
             CAST(count(*) FILTER (WHERE visib IS NULL) AS BIGINT) AS null_visib,
             CAST(count(*) FILTER (WHERE wind_speed > 200) AS BIGINT) AS implausible_wind
      FROM d GROUP BY origin)
SELECT s.origin, s.stored_rows, s.distinct_hours, CAST(s.stored_rows - q.distinct_rows AS BIGINT) AS repeated_rows,
       CAST(8760 - q.hours_2013 AS BIGINT) AS missing_hours, q.null_gust, q.null_pressure, q.null_visib, q.implausible_wind
FROM s JOIN q USING (origin)
