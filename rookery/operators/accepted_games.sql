-- The rows of the batches without violations, in silver's types.
FROM ${conformed_rows} ANTI JOIN ${silver_violations} USING (batch_id)
