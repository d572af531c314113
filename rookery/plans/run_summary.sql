WITH documents AS MATERIALIZED ${refreshed_documents},
refused AS (FROM (WITH staged_games AS (FROM documents WHERE error IS NULL) FROM ${silver_violations})),
runs AS (
    SELECT username, period, a.batch_id, coalesce(inserted_count, 0) AS inserted_count,
           (SELECT count(*) - count(error) FROM documents d WHERE d.batch_id = a.batch_id) AS validated_count,
           (SELECT count(error) FROM documents d WHERE d.batch_id = a.batch_id) AS invalid_count
    FROM (SELECT DISTINCT username, period FROM ${normalize_requests} WHERE valid)
    LEFT JOIN ${answered_months} a ON username = source_username AND period = source_period
), settled AS (
    SELECT *, CASE WHEN batch_id IS NULL THEN 'not_run' WHEN validated_count = 0 THEN 'error'
                   WHEN batch_id IN (SELECT batch_id FROM refused) THEN 'refused' ELSE 'success' END AS load_status
    FROM runs
)
SELECT username, period, if(load_status IN ('not_run', 'refused'), 'failed', 'success') AS status,
       inserted_count, validated_count, invalid_count, load_status, if(load_status = 'success', validated_count, 0) AS inserted
FROM settled
