WITH named AS (
    SELECT 'bronze' AS layer, doc_id::VARCHAR AS row_key,
           [source_username, document ->> '$.white.username', document ->> '$.black.username'] AS names
    FROM ${stored_documents}
    UNION ALL SELECT 'staging', batch_id::VARCHAR, [source_username, white_username, black_username] FROM staged_games
    UNION ALL SELECT 'silver', game_id, [source_username, white_username, black_username] FROM silver_games
), marked AS MATERIALIZED (
    SELECT *, list_has_any([lower(trim(name, ' ')) FOR name IN names], ['quillowrook', 'brenwyx_owl']) AS erased FROM named
), remaining AS MATERIALIZED (
    FROM silver_games WHERE game_id IN (SELECT row_key FROM marked WHERE layer = 'silver' AND NOT erased)
), counted AS (
    SELECT layer, row_key, count(*) FILTER (erased) AS games_removed, count(*) FILTER (NOT erased) AS games_left
    FROM (
        SELECT layer, row_key, erased FROM marked
        UNION ALL SELECT 'gold', unnest(names[2:]), erased FROM marked WHERE layer = 'silver'
    )
    GROUP BY ALL HAVING games_removed > 0
)
SELECT counted.*, avg_rating, win_rate
FROM counted LEFT JOIN (WITH silver_games AS (FROM remaining) FROM ${player_stats}) ON layer = 'gold' AND row_key = username
