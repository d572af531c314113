SELECT first(game_id ORDER BY end_time NULLS LAST, game_id) AS first_game_id, len(moves)::INTEGER AS plies, count(*) AS games,
       count(DISTINCT (white_username, black_username)) AS pairings,
       len(list_distinct(list(white_username) || list(black_username))) AS players
FROM ${games_with_moves}
WHERE len(moves) >= 20
GROUP BY moves
HAVING games > 1
