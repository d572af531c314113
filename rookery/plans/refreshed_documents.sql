-- The judged documents that a refresh cleans, each with the batch of its player-month.
WITH owned AS MATERIALIZED (FROM ${refreshed_bronze} JOIN ${answered_months} USING (source_username, source_period))
SELECT judged.* EXCLUDE (doc_id) REPLACE (coalesce(game_id, '') AS game_id, coalesce(url, 'None') AS url), batch_id
FROM (WITH raw_games AS MATERIALIZED (SELECT * REPLACE (row_number() OVER () AS doc_id) FROM owned) FROM ${judged_documents}) judged
JOIN (SELECT DISTINCT source_username, source_period, batch_id FROM owned) USING (source_username, source_period)
