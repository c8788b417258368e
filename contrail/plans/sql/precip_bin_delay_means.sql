-- Mean delay in the test months per quantile bin of precip: lo < x <= hi, bin 1 also holding the minimum.
WITH t AS (SELECT precip AS x, arr_delay FROM model_table WHERE month IN (11, 12) AND precip IS NOT NULL),
e AS (SELECT DISTINCT unnest(quantile_cont(x, [0.0, 0.05, 0.1, 0.15, 0.2, 0.25, 0.3, 0.35, 0.4, 0.45, 0.5, 0.55,
                                              0.6, 0.65, 0.7, 0.75, 0.8, 0.85, 0.9, 0.95, 1.0]::DOUBLE[])) AS edge FROM t),
o AS (SELECT edge, row_number() OVER (ORDER BY edge) AS i FROM e),
b AS (SELECT CAST(a.i AS INTEGER) AS bin, a.edge AS lo, c.edge AS hi FROM o a JOIN o c ON c.i = a.i + 1)
SELECT b.bin, b.lo, b.hi, CAST(count(t.x) AS BIGINT) AS n, avg(t.arr_delay) AS mean_delay
FROM b LEFT JOIN t ON (t.x > b.lo AND t.x <= b.hi) OR (b.bin = 1 AND t.x = b.lo)
GROUP BY b.bin, b.lo, b.hi
