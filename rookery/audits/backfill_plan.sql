WITH calendar AS (
    SELECT strftime(start, '%Y-%m') AS period, start + INTERVAL 1 MONTH AS over_at
    FROM range(TIMESTAMP '2000-01-01', TIMESTAMP '2024-02-01', INTERVAL 1 MONTH) AS starts(start)
), players AS (
    SELECT username, min(period) AS first_period FROM ${normalize_requests} JOIN calendar USING (period) GROUP BY username
)
SELECT p.username, c.period,
       CASE WHEN count(fetch_id) = 0 THEN 'never_fetched' WHEN count(games) = 0 THEN 'failed' ELSE 'partial' END AS reason,
       max(fetched_at) FILTER (error IS NULL) AS last_good_at
FROM players p
JOIN calendar c ON c.period >= first_period
LEFT JOIN ${judged_responses} r ON r.username = p.username AND r.period = c.period
GROUP BY p.username, c.period, over_at
HAVING last_good_at IS NULL OR last_good_at < over_at
