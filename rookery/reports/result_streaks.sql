-- Spells each player's results as one word of w, l and d, and searches it for runs.
WITH histories AS (
    SELECT username, string_agg(outcome[1], '' ORDER BY end_time, game_id, colour DESC) AS word,
           list(end_time ORDER BY end_time) AS times
    FROM ${sides} WHERE score IS NOT NULL AND end_time IS NOT NULL GROUP BY username
)
SELECT username,
       list_max([length(run) FOR run IN regexp_split_to_array(word, '[ld]')]) AS longest_wins,
       list_max([length(run) FOR run IN regexp_split_to_array(word, '[wd]')]) AS longest_losses,
       list_max([length(run) FOR run IN string_split(word, 'l')]) AS longest_unbeaten,
       CASE WHEN longest_wins > 0 THEN times[strpos(word, repeat('w', longest_wins))] END AS best_run_start,
       CASE word[-1] WHEN 'w' THEN 'win' WHEN 'l' THEN 'loss' ELSE 'draw' END AS current_result,
       length(word) - length(rtrim(word, word[-1])) AS current_length
FROM histories
