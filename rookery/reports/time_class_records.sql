SELECT username, time_class, count(*) AS games, count(*) FILTER (colour = 'white') AS white_games,
       count(*) FILTER (score = 1) AS wins, count(*) FILTER (score = 0) AS losses, count(*) FILTER (score = 0.5) AS draws,
       (wins + draws / 2) / games AS score_rate, avg(opponent_rating) FILTER (opponent_rating > 0) AS avg_opponent_rating
FROM ${sides}
WHERE score IS NOT NULL
GROUP BY username, time_class
