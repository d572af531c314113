WITH archive_requests AS (SELECT 0 AS request_id, NULL::VARCHAR AS username, NULL::VARCHAR AS year, '1' AS month)
SELECT * REPLACE (duration_minutes::DOUBLE AS duration_minutes)
FROM ${refreshed_silver}
WHERE source_username = 'zorvantide' AND source_period = '2024-01'
