-- 50 equal-width bins of arrival delay from min to max: lo <= v < hi, the last bin also holding v = hi.
WITH s AS (SELECT min(arr_delay) AS mn, max(arr_delay) AS mx, count(*) AS total, avg(arr_delay) AS mean_delay,
                  median(arr_delay) AS median_delay FROM model_table),
r AS (SELECT CASE WHEN mn = mx THEN mn - 0.5 ELSE mn END AS lo0, CASE WHEN mn = mx THEN mx + 0.5 ELSE mx END AS hi0,
             total, mean_delay, median_delay FROM s),
b AS (SELECT CAST(k AS INTEGER) AS bin,
             CAST(k - 1 AS DOUBLE) * ((hi0 - lo0) / 50.0) + lo0 AS lo,
             CASE WHEN k = 50 THEN hi0 ELSE CAST(k AS DOUBLE) * ((hi0 - lo0) / 50.0) + lo0 END AS hi,
             total, mean_delay, median_delay
      FROM r, range(1, 51) AS t(k))
SELECT b.bin, b.lo, b.hi, CAST(count(m.arr_delay) AS BIGINT) AS n,
       count(m.arr_delay) / (b.total * (b.hi - b.lo)) AS density, b.mean_delay, b.median_delay
FROM b LEFT JOIN model_table m
  ON m.arr_delay >= b.lo AND (m.arr_delay < b.hi OR (b.bin = 50 AND m.arr_delay = b.hi))
GROUP BY b.bin, b.lo, b.hi, b.total, b.mean_delay, b.median_delay
