-- Both sides of the games between two different real names.
FROM ${sides} WHERE username <> opponent AND NOT list_has_any([username, opponent], ['unknown', 'None'])
