WITH attempts AS (
    SELECT request_id, fetch_id, error, len(games) AS games, row_number() OVER history AS number
    FROM ${judged_responses}
    WINDOW history AS (PARTITION BY request_id ORDER BY fetched_at, fetch_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
    QUALIFY number <= 3 AND count(error) OVER history = number - 1
)
SELECT r.request_id,
       CASE WHEN NOT valid THEN 'invalid' WHEN count(number) = 0 THEN 'unanswered' WHEN count(a.games) = 0 THEN 'failed'
            WHEN max(a.games) = 0 THEN 'empty' ELSE 'fetched' END AS status,
       count(number)::INTEGER AS attempts, max(fetch_id) FILTER (error IS NULL) AS fetch_id, max(a.games) AS games,
       arg_max(error, number) AS last_error
FROM ${normalize_requests} r LEFT JOIN attempts a ON r.request_id = a.request_id AND valid
GROUP BY r.request_id, valid
