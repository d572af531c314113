SELECT game_id, count(DISTINCT url) AS urls, min(url) AS first_url, max(url) AS last_url,
       count(*) FILTER (layer = 'bronze') AS bronze_rows, count(*) FILTER (layer = 'staged') AS staged_rows,
       max(url) FILTER (layer = 'silver') AS silver_url
FROM (
    SELECT game_id, url, 'bronze' AS layer FROM raw_games
    UNION ALL SELECT game_id, url, 'staged' FROM staged_games
    UNION ALL SELECT game_id, url, 'silver' FROM silver_games
)
WHERE game_id IS NOT NULL AND url IS NOT NULL
GROUP BY game_id
HAVING urls > 1
