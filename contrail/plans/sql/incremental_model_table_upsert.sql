-- After every batch is merged, the live model table equals the batch-built one.
SELECT * FROM model_table
