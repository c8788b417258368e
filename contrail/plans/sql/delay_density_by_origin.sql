-- Per origin, a 30-bin density histogram of delays within [-50, 100] on the origin's own kept range.
WITH k AS (SELECT origin, arr_delay FROM model_table WHERE arr_delay BETWEEN -50 AND 100),
s AS (SELECT origin, min(arr_delay) AS mn, max(arr_delay) AS mx, count(*) AS kept FROM k GROUP BY origin),
a AS (SELECT origin, CAST(count(*) AS BIGINT) AS n_all FROM model_table GROUP BY origin),
b AS (SELECT s.origin, CAST(t.k AS INTEGER) AS bin, s.kept,
             CAST(t.k - 1 AS DOUBLE) * ((hi0 - lo0) / 30.0) + lo0 AS lo,
             CASE WHEN t.k = 30 THEN hi0 ELSE CAST(t.k AS DOUBLE) * ((hi0 - lo0) / 30.0) + lo0 END AS hi
      FROM (SELECT *, CASE WHEN mn = mx THEN mn - 0.5 ELSE mn END AS lo0,
                      CASE WHEN mn = mx THEN mx + 0.5 ELSE mx END AS hi0 FROM s) s, range(1, 31) AS t(k))
SELECT b.origin, b.bin, b.lo, b.hi, CAST(count(k.arr_delay) AS BIGINT) AS n,
       count(k.arr_delay) / (b.kept * (b.hi - b.lo)) AS density, a.n_all
FROM b JOIN a USING (origin)
LEFT JOIN k ON k.origin = b.origin AND k.arr_delay >= b.lo AND (k.arr_delay < b.hi OR (b.bin = 30 AND k.arr_delay = b.hi))
GROUP BY b.origin, b.bin, b.lo, b.hi, b.kept, a.n_all
