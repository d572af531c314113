-- Silver after a refresh.
WITH batches AS MATERIALIZED (SELECT * EXCLUDE (error) FROM ${refreshed_documents} WHERE error IS NULL)
FROM (WITH staged_games AS (FROM batches) FROM ${loaded_silver})
