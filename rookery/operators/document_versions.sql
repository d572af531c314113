-- The stored and the fetched versions of each url, numbered in order.
SELECT *, row_number() OVER (PARTITION BY url ORDER BY doc_id NULLS LAST, extraction_timestamp, fetch_id, position) AS version
FROM (SELECT * EXCLUDE (payload) FROM ${stored_documents} UNION ALL BY NAME FROM ${fetched_games})
