SELECT least(white_username, black_username) AS player_a, greatest(white_username, black_username) AS player_b,
       count(*) AS games,
       count(*) FILTER (outcome = if(white_username < black_username, 'win', 'loss')) AS a_wins,
       count(*) FILTER (outcome = if(white_username < black_username, 'loss', 'win')) AS b_wins,
       count(*) FILTER (outcome = 'draw') AS draws, count(*) FILTER (white_username < black_username) AS a_white_games,
       min(end_time) AS first_game, max(end_time) AS last_game
FROM silver_games
WHERE outcome IN ('win', 'loss', 'draw') AND white_username <> black_username
GROUP BY player_a, player_b
