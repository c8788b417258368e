-- Share of flights more than an hour late and early, by departure hour and rain.
SELECT dep_hour, is_precip, CAST(count(*) AS BIGINT) AS n,
       100.0 * avg(CASE WHEN arr_delay > 60 THEN 1.0 ELSE 0.0 END) AS pct_severe,
       100.0 * avg(CASE WHEN arr_delay < 0 THEN 1.0 ELSE 0.0 END) AS pct_early
FROM model_table GROUP BY dep_hour, is_precip
