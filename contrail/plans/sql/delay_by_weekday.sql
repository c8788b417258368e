-- Mean delay per weekday against the unweighted mean of the weekday means.
WITH d AS (SELECT dow, CAST(count(*) AS BIGINT) AS n, avg(arr_delay) AS mean_delay FROM model_table GROUP BY dow)
SELECT dow, n, mean_delay, (SELECT avg(mean_delay) FROM d) AS mean_of_means,
       mean_delay > (SELECT avg(mean_delay) FROM d) AS above_average
FROM d
