-- Monthly delay statistics with a band of half a standard deviation.
SELECT month, n, mean_delay, std_delay, mean_delay - std_delay / 2 AS band_low, mean_delay + std_delay / 2 AS band_high
FROM (SELECT month, CAST(count(*) AS BIGINT) AS n, avg(arr_delay) AS mean_delay, stddev_samp(arr_delay) AS std_delay
      FROM model_table GROUP BY month)
