-- The requested player-months with a good response, numbered in the order in which they load.
WITH wanted AS MATERIALIZED ${requested_responses}
SELECT username AS source_username, period AS source_period, sum(len(games))::BIGINT AS inserted_count,
       row_number() OVER (ORDER BY period, username) AS batch_id
FROM (WITH archive_responses AS (FROM wanted) FROM ${judged_responses})
WHERE error IS NULL
GROUP BY username, period
