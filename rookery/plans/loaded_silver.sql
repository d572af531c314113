-- Silver after loading the staged batches.
WITH loaded AS MATERIALIZED (
    SELECT * EXCLUDE (batch_id), TIMESTAMP '2024-02-01' AS updated_at
    FROM ${accepted_games}
    QUALIFY batch_id = max(batch_id) OVER (PARTITION BY game_id)
)
FROM silver_games ANTI JOIN loaded USING (game_id)
UNION ALL BY NAME
FROM loaded
