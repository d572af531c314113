WITH refreshed AS MATERIALIZED ${refreshed_silver}
FROM (WITH silver_games AS (FROM refreshed) FROM ${player_stats})
