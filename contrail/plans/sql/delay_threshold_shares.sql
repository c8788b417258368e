-- Percent of flights early and more than an hour late.
SELECT 100.0 * avg(CASE WHEN arr_delay < 0 THEN 1.0 ELSE 0.0 END) AS pct_early,
       100.0 * avg(CASE WHEN arr_delay > 60 THEN 1.0 ELSE 0.0 END) AS pct_severe
FROM model_table
