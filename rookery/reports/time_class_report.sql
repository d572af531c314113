SELECT * EXCLUDE (source_username) FROM ${time_class_report_all_players} WHERE source_username = 'zorvantide'
