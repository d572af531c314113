-- The standard games, each with the list of its moves.
SELECT silver_games.*, coalesce(moves, []) AS moves
FROM silver_games
LEFT JOIN (SELECT game_id, list(move ORDER BY ply) AS moves FROM ${pgn_moves} GROUP BY game_id) USING (game_id)
WHERE rules = 'chess'
