WITH checked AS (
    SELECT source_period, game_id, count(*) OVER (PARTITION BY source_period) AS all_games,
           rating_diff <> white_rating::BIGINT - black_rating AS wrong_rating_diff,
           strftime(end_time, '%Y-%m') <> source_period AS ended_in_another_month,
           lower(source_username) NOT IN (lower(white_username), lower(black_username)) AS owner_did_not_play,
           white_username = black_username AS same_name_on_both_sides,
           game_id <> string_split(url, '/')[-1] AS id_not_from_url,
           extraction_timestamp < end_time AS fetched_before_it_ended,
           updated_at < extraction_timestamp AS loaded_before_it_was_fetched,
           duration_minutes < 0 AS ended_before_it_started
    FROM silver_games
)
SELECT source_period, contradiction, count(*) AS games, count(*) / all_games AS share, min(game_id) AS example_game_id
FROM (UNPIVOT checked ON COLUMNS(* EXCLUDE (source_period, game_id, all_games)) INTO NAME contradiction VALUE applies)
WHERE applies
GROUP BY source_period, contradiction, all_games
