-- The player statistics of silver after loading the staged batches.
WITH after_load AS MATERIALIZED ${loaded_silver}
FROM (WITH silver_games AS (FROM after_load) FROM ${player_stats})
