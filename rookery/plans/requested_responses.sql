-- The responses for the player-months of the valid requests.
FROM archive_responses a
SEMI JOIN ${normalize_requests} r
ON r.username = a.username AND r.period = a.year || '-' || if(length(a.month) < 2, lpad(a.month, 2, '0'), a.month)
