SELECT coalesce(b.game_id, s.game_id) AS game_id, count(doc_id) AS documents, count(doc_id) - count(error) AS valid_documents,
       count(s.game_id) > 0 AS in_silver,
       CASE WHEN documents = 0 THEN 'silver_only' WHEN valid_documents = 0 THEN 'rejected' WHEN NOT in_silver THEN 'not_loaded'
            WHEN bool_or(
                error IS NULL AND coalesce(b.url, 'None') = s.url AND b.end_time = s.end_time AND b.outcome = s.outcome
                AND b.white_username = s.white_username AND b.black_username = s.black_username
                AND b.white_rating = s.white_rating AND b.black_rating = s.black_rating
                AND b.time_class = s.time_class AND b.rules = s.rules
            ) THEN 'agrees' ELSE 'differs' END AS state
FROM (SELECT * REPLACE (coalesce(game_id, '') AS game_id) FROM ${judged_documents}) b
FULL JOIN silver_games s ON b.game_id = s.game_id
GROUP BY 1
