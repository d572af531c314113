SELECT eco, ((white_rating::BIGINT + black_rating) // 800 * 400)::INTEGER AS rating_band, count(*) AS games,
       count(*) FILTER (outcome = 'win') AS white_wins, count(*) FILTER (outcome = 'draw') AS draws,
       count(*) FILTER (outcome = 'loss') AS black_wins, games / sum(games) OVER (PARTITION BY rating_band) AS share,
       (rank() OVER (PARTITION BY rating_band ORDER BY games DESC))::INTEGER AS popularity, avg(len(moves)) AS avg_plies
FROM ${games_with_moves} JOIN ${pgn_tags} USING (game_id)
WHERE outcome IN ('win', 'loss', 'draw') AND white_rating > 0 AND black_rating > 0 AND eco IS NOT NULL
GROUP BY eco, rating_band
