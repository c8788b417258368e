-- Rows written to each month partition of the model table.
SELECT month, CAST(count(*) AS BIGINT) AS rows FROM model_table GROUP BY month
