-- Weather keys held by two or more stored rows, with copies and distinct versions.
SELECT origin, time_hour, CAST(count(*) AS BIGINT) AS copies,
       CAST(count(DISTINCT (origin, year, month, day, hour, temp, dewp, humid, wind_dir, wind_speed, wind_gust,
                            precip, pressure, visib, time_hour)) AS BIGINT) AS versions
FROM weather WHERE origin IS NOT NULL AND time_hour IS NOT NULL
GROUP BY origin, time_hour HAVING count(*) > 1
