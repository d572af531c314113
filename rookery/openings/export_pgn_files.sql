WITH contents AS (
    SELECT source_username, source_period, count(*) AS games,
           string_agg(record || E'\n\n', '' ORDER BY end_time NULLS LAST, game_id) AS content
    FROM (SELECT *, trim(replace(pgn, E'\r\n', E'\n'), E' \t\r\n') AS record FROM silver_games)
    WHERE record NOT IN ('', 'None')
    GROUP BY ALL
)
SELECT source_username, source_period, games, strlen(content) AS file_bytes, sha256(content) AS digest FROM contents
