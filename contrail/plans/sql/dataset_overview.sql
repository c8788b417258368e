-- One-line overview of the model table.
SELECT CAST(count(*) AS BIGINT) AS n_rows, min(month) AS first_month, max(month) AS last_month,
       (SELECT string_agg(origin, ', ' ORDER BY origin) FROM (SELECT DISTINCT origin FROM model_table)) AS origins,
       CAST(count(DISTINCT carrier) AS BIGINT) AS n_carriers
FROM model_table
