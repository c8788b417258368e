-- Count and mean arrival delay per carrier and month.
SELECT carrier, month, CAST(count(*) AS BIGINT) AS n, avg(arr_delay) AS mean_delay
FROM model_table GROUP BY carrier, month
