-- Bronze after merging the responses into it.
WITH versions AS MATERIALIZED ${document_versions},
fields AS (
    SELECT url, key, arg_max(value, (version, id)) AS value FROM versions, json_each(document) GROUP BY ALL
), payloads AS (
    SELECT url, json_group_object(key, value)::VARCHAR AS payload FROM fields GROUP BY url
), headers AS (
    SELECT url, max(doc_id) AS doc_id, arg_max(game_id, version) AS game_id,
           arg_max_null(source_username, version) AS source_username,
           arg_max_null(source_period, version) AS source_period,
           arg_max_null(extraction_timestamp, version) AS extraction_timestamp
    FROM versions GROUP BY url
)
SELECT headers.*, coalesce(payload, '{}') AS payload
FROM headers LEFT JOIN payloads ON headers.url IS NOT DISTINCT FROM payloads.url
