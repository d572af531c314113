SELECT * EXCLUDE (document) FROM ${fetched_games}
