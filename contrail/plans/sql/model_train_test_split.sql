-- Rows per month and the split each month belongs to.
SELECT month, CASE WHEN month BETWEEN 1 AND 10 THEN 'train' WHEN month BETWEEN 11 AND 12 THEN 'test' END AS split,
       CAST(count(*) AS BIGINT) AS n
FROM model_table GROUP BY month
