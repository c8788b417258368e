-- Count, mean and sample std of arrival delay per departure airport.
SELECT origin, CAST(count(*) AS BIGINT) AS n, avg(arr_delay) AS mean_delay, stddev_samp(arr_delay) AS std_delay
FROM model_table GROUP BY origin
