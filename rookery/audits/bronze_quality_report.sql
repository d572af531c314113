SELECT source_period, count(*) AS documents, count(error) AS rejected, rejected / documents AS reject_rate,
       first(error ORDER BY alike DESC, error) AS top_error,
       count(*) FILTER (error IS NULL AND list_has_any([white_username, black_username], ['unknown', 'None'])) AS placeholder_names,
       count(*) FILTER (error IS NULL AND 0 IN (white_rating, black_rating)) AS zero_ratings,
       count(*) FILTER (error IS NULL AND pgn IN ('', 'None')) AS missing_records,
       count(*) FILTER (error IS NULL AND duration_minutes = 0) AS zero_durations,
       count(*) FILTER (error IS NULL AND duration_minutes < 0) AS negative_durations
FROM (SELECT *, count(error) OVER (PARTITION BY source_period, error) AS alike FROM ${judged_documents})
GROUP BY source_period
