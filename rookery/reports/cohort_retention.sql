WITH players AS (
    SELECT list(DISTINCT date_trunc('month', end_time)) AS active, min(date_trunc('month', end_time)) AS began
    FROM ${sides} WHERE end_time IS NOT NULL AND username NOT IN ('unknown', 'None') GROUP BY username
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY began) AS cohort_size FROM players
)
SELECT strftime(began, '%Y-%m') AS cohort, date_diff('month', began, start)::INTEGER AS months_since, cohort_size,
       count(*) AS active_players, active_players / cohort_size AS retention,
       count(*) FILTER (start > began AND NOT list_contains(active, start - INTERVAL 1 MONTH)) AS returned
FROM (SELECT *, unnest(active) AS start FROM sized)
GROUP BY began, start, cohort_size
