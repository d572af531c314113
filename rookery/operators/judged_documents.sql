-- Every bronze document with its first error and, if it has none, its clean columns.
WITH fields AS (
    SELECT doc_id, path, json_type(document, '$.' || path) AS kind, document ->> ('$.' || path) AS content
    FROM ${stored_documents}, unnest([
        'pgn', 'time_class', 'rules', 'time_control', 'start_time', 'end_time', 'white', 'black',
        'white.username', 'black.username', 'white.rating', 'black.rating', 'white.result', 'black.result'
    ]) AS paths(path)
), readings AS (
    SELECT doc_id, map(list(path), list({
        kind: kind,
        text: CASE kind WHEN 'NULL' THEN 'None' WHEN 'BOOLEAN' THEN if(content = 'true', 'True', 'False') ELSE content END,
        number: number,
        empty: coalesce(kind IS NULL OR kind = 'NULL' OR number = 0 OR content = ''
                        OR (kind <> 'VARCHAR' AND content IN ('[]', '{}')), false),
        whole: CASE WHEN kind IS NULL THEN 0
                    WHEN regexp_full_match(content, '\s*[+-]?[0-9]+\s*') THEN try_cast(content AS BIGINT)
                    ELSE try_cast(trunc(number) AS BIGINT) END
    })) AS f
    FROM (
        SELECT *, CASE WHEN kind = 'BOOLEAN' THEN (content = 'true')::DOUBLE
                       WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN content::DOUBLE END AS number
        FROM fields
    )
    GROUP BY doc_id
), timed AS (
    SELECT *, f['end_time'].number AS ended, coalesce(f['start_time'].number, 0) AS started,
           CASE WHEN f['time_control'].kind = 'VARCHAR' AND contains(f['time_control'].text, '+')
                THEN split_part(f['time_control'].text, '+', 1) END AS base
    FROM raw_games JOIN readings USING (doc_id)
)
SELECT doc_id, game_id, url,
       CASE WHEN f['end_time'].empty THEN 'missing_end_time'
            WHEN (NOT f['white'].empty AND f['white'].kind <> 'OBJECT')
              OR (NOT f['black'].empty AND f['black'].kind <> 'OBJECT') THEN 'bad_player'
            WHEN f['white.rating'].whole IS NULL OR f['black.rating'].whole IS NULL THEN 'bad_rating'
            WHEN ended IS NULL OR ended < epoch(DATE '0001-01-01') OR ended >= epoch(DATE '10000-01-01') THEN 'bad_end_time'
            WHEN ended > epoch(TIMESTAMP '2024-02-01') THEN 'future_end_time'
            WHEN f['white.result'].kind <> 'VARCHAR' OR f['black.result'].kind <> 'VARCHAR' THEN 'bad_result'
            WHEN f['start_time'].kind IN ('VARCHAR', 'ARRAY', 'OBJECT') THEN 'bad_start_time'
            WHEN started <= 0 AND NOT regexp_full_match(base, '\s*-?[0-9]+\s*') THEN 'bad_time_control'
       END AS error,
       coalesce(f['pgn'].text, '') AS pgn,
       coalesce(f['white.username'].text, 'unknown') AS white_username,
       coalesce(f['black.username'].text, 'unknown') AS black_username,
       f['white.rating'].whole AS white_rating,
       f['black.rating'].whole AS black_rating,
       lower(coalesce(f['time_class'].text, 'blitz')) AS time_class,
       coalesce(f['rules'].text, 'chess') AS rules,
       CASE WHEN error IS NULL THEN make_timestamp(round(ended * 1e6)::BIGINT) END AS end_time,
       try_cast(white_rating::HUGEINT - black_rating AS BIGINT) AS rating_diff,
       CASE WHEN lower(f['white.result'].text) = 'win' THEN 'win'
            WHEN lower(f['black.result'].text) = 'win' THEN 'loss' ELSE 'draw' END AS outcome,
       CASE WHEN started > 0 THEN round((ended - started) / 60, 2)
            ELSE coalesce(try_cast(base AS DOUBLE) / 60, 0) END AS duration_minutes,
       source_username, source_period, extraction_timestamp
FROM timed
