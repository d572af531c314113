WITH used AS (
    SELECT *, count(*) OVER (PARTITION BY source_period) AS in_period FROM ${stored_documents} WHERE document IS NOT NULL
), tops AS (
    SELECT doc_id, key AS name, arg_max(value, id) AS content FROM used, json_each(document) GROUP BY ALL
), paths AS (
    SELECT doc_id, name AS field, json_type(content) AS kind FROM tops
    UNION ALL
    SELECT doc_id, name || '.' || key, json_type(arg_max(value, id))
    FROM (FROM tops WHERE json_type(content) = 'OBJECT'), json_each(content) GROUP BY doc_id, name, key
)
SELECT source_period, field AS path,
       CASE WHEN kind = 'VARCHAR' THEN 'string' WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(kind) END AS json_type,
       count(DISTINCT doc_id) AS documents, documents / max(in_period) AS share, min(extraction_timestamp) AS first_seen
FROM paths JOIN used USING (doc_id)
GROUP BY 1, 2, 3
