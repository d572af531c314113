WITH known AS (
    SELECT lower(username) AS username, strftime(end_time, '%Y') AS year, strftime(end_time, '%m') AS month,
           count(*) AS known_games, max(rating) FILTER (rating > 0) AS top_rating, max(end_time) AS last_game
    FROM ${sides} s
    WHERE end_time IS NOT NULL AND s.username NOT IN ('unknown', 'None', '')
    GROUP BY ALL
)
FROM known k
ANTI JOIN ${normalize_requests} r ON lower(r.username) = k.username AND r.year = k.year AND r.month = k.month
