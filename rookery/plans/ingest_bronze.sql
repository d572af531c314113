SELECT url, game_id, source_username, source_period, extraction_timestamp,
       coalesce(array_to_string(list_sort([
           name FOR name IN json_keys(payload)
           IF name NOT IN ('game_id', 'source_username', 'source_period', 'extraction_timestamp')
       ]), ','), '') AS field_names,
       CASE WHEN json_type(payload, '$.pgn') = 'VARCHAR' THEN payload ->> '$.pgn' END AS pgn,
       CASE WHEN json_type(payload, '$.white.username') = 'VARCHAR' THEN payload ->> '$.white.username' END AS white_username,
       try_cast(json_extract(payload, '$.white.rating')::VARCHAR AS DOUBLE) AS white_rating,
       try_cast(json_extract(payload, '$.black.rating')::VARCHAR AS DOUBLE) AS black_rating
FROM ${merged_documents}
