-- Box-plot statistics per origin: exact quartiles, whiskers within 1.5 IQR, outlier count.
WITH q AS (SELECT origin, CAST(count(*) AS BIGINT) AS n, quantile_cont(arr_delay, 0.25) AS q1,
                  quantile_cont(arr_delay, 0.5) AS median, quantile_cont(arr_delay, 0.75) AS q3
           FROM model_table GROUP BY origin)
SELECT q.origin, q.n, q.q1, q.median, q.q3,
       min(CASE WHEN m.arr_delay >= q.q1 - 1.5 * (q.q3 - q.q1) THEN m.arr_delay END) AS whisker_low,
       max(CASE WHEN m.arr_delay <= q.q3 + 1.5 * (q.q3 - q.q1) THEN m.arr_delay END) AS whisker_high,
       CAST(sum(CASE WHEN m.arr_delay < q.q1 - 1.5 * (q.q3 - q.q1) OR m.arr_delay > q.q3 + 1.5 * (q.q3 - q.q1)
                THEN 1 ELSE 0 END) AS BIGINT) AS n_outliers
FROM q JOIN model_table m USING (origin) GROUP BY q.origin, q.n, q.q1, q.median, q.q3
