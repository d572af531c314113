SELECT doc_id, game_id, error FROM ${judged_documents} WHERE error IS NOT NULL
