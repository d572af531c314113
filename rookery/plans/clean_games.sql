SELECT * EXCLUDE (error) REPLACE (coalesce(game_id, '') AS game_id, coalesce(url, 'None') AS url)
FROM ${judged_documents}
WHERE error IS NULL
