-- Bronze with each payload as a JSON object, or null if it is none.
SELECT *, CASE WHEN json_valid(payload) THEN CASE WHEN json_type(payload) = 'OBJECT' THEN payload::JSON END END AS document
FROM raw_games
