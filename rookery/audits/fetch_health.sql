SELECT fetched_at::DATE AS day, count(*) AS attempts, count(DISTINCT (username, period)) AS archives,
       count(*) FILTER (error = 'no_answer') AS timeouts,
       count(*) FILTER (http_status = 429) AS throttled,
       count(*) FILTER (error = 'http_error' AND http_status <> 429) AS http_errors,
       count(*) FILTER (error IN ('bad_json', 'bad_games')) AS bad_bodies,
       count(error) / count(*) AS failure_rate,
       coalesce(sum(len(games)), 0)::BIGINT AS games
FROM ${judged_responses}
GROUP BY day
