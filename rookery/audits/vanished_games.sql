WITH games AS MATERIALIZED ${fetched_games},
latest AS (
    SELECT username AS source_username, period AS source_period, fetch_id AS latest_id, fetched_at AS checked_at
    FROM ${judged_responses} WHERE error IS NULL
    QUALIFY row_number() OVER (PARTITION BY username, period ORDER BY fetched_at DESC, fetch_id DESC) = 1
)
SELECT source_username, source_period, url,
       min(extraction_timestamp) AS first_seen, max(extraction_timestamp) AS last_seen, checked_at
FROM games JOIN latest USING (source_username, source_period)
WHERE url IS NOT NULL
GROUP BY ALL
HAVING NOT bool_or(fetch_id = latest_id)
