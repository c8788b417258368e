-- Peak and off-peak delay statistics with an error bar of a tenth of a standard deviation.
SELECT is_peak, CAST(count(*) AS BIGINT) AS n, avg(arr_delay) AS mean_delay, stddev_samp(arr_delay) AS std_delay,
       stddev_samp(arr_delay) / 10 AS error_bar
FROM model_table GROUP BY is_peak
