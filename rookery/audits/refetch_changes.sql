-- Two values are equal if their trees have the same nodes, with numbers compared by value.
WITH fields AS (
    SELECT url, version, fetch_id, position, key AS field, arg_max(value, id) AS content
    FROM ${document_versions}, json_each(document) WHERE url IS NOT NULL GROUP BY ALL
), trees AS (
    SELECT url, version, fetch_id, position, field, list_sort(list(
        fullkey || ' ' || CASE WHEN type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN (atom::DOUBLE + 0)::VARCHAR
                               ELSE type || coalesce(atom ->> '$', '') END
    )) AS nodes
    FROM fields, json_tree(content) GROUP BY ALL
)
SELECT fetch_id, position, field, url, if(lag(nodes) OVER history IS NULL, 'added', 'changed') AS change
FROM trees
WINDOW history AS (PARTITION BY url, field ORDER BY version)
QUALIFY version > 1 AND fetch_id IS NOT NULL AND nodes IS DISTINCT FROM lag(nodes) OVER history
