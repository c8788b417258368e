-- The model table itself.
SELECT * FROM model_table
