-- Bronze after a refresh.
WITH wanted AS MATERIALIZED ${requested_responses}
FROM (WITH archive_responses AS (FROM wanted) FROM ${merged_documents})
