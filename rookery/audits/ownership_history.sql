WITH islands AS (
    SELECT url, source_username, min(version) AS opened, arg_min_null(extraction_timestamp, version) AS valid_from,
           count(*) AS sightings
    FROM (
        SELECT *, version - row_number() OVER (PARTITION BY url, source_username ORDER BY version) AS island
        FROM ${document_versions} WHERE url IS NOT NULL
    )
    GROUP BY url, source_username, island
)
SELECT url, (row_number() OVER history)::INTEGER AS spell, source_username, valid_from,
       lead(valid_from) OVER history AS valid_to, sightings
FROM islands
WINDOW history AS (PARTITION BY url ORDER BY opened)
