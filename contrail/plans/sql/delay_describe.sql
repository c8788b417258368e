-- Count, mean, sample std, extremes and exact interpolated quartiles of arrival delay.
SELECT CAST(count(arr_delay) AS BIGINT) AS n, avg(arr_delay) AS mean, stddev_samp(arr_delay) AS std,
       min(arr_delay) AS min, quantile_cont(arr_delay, 0.25) AS q25, quantile_cont(arr_delay, 0.5) AS median,
       quantile_cont(arr_delay, 0.75) AS q75, max(arr_delay) AS max
FROM model_table
