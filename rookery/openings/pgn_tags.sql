WITH lines AS (
    SELECT game_id, unnest(parts) AS line, unnest(range(len(parts))) AS number
    FROM (SELECT game_id, regexp_split_to_array(pgn, '\r?\n') AS parts FROM silver_games)
), tags AS (
    SELECT game_id, regexp_extract(line, '^\[(\w+)', 1) AS name,
           arg_min(regexp_replace(regexp_extract(line, '"(.*)"', 1), '\\(["\\])', '\1', 'g'), number) AS content
    FROM lines WHERE regexp_full_match(line, '\[\w+ ".*"\]') GROUP BY ALL
)
SELECT game_id, max(content) FILTER (name = 'Event') AS event, max(content) FILTER (name = 'Date') AS game_date,
       max(content) FILTER (name = 'Result') AS result, max(content) FILTER (name = 'ECO') AS eco,
       max(content) FILTER (name = 'TimeControl') AS time_control, max(content) FILTER (name = 'Termination') AS termination,
       result || ' ' || outcome IN ('1-0 win', '0-1 loss', '1/2-1/2 draw') AS result_agrees
FROM silver_games LEFT JOIN tags USING (game_id)
GROUP BY game_id, outcome
