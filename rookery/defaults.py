"""Default parameter values."""

from datetime import datetime

# The archive to fetch when a request has no parameters.
USERNAME = "zorvantide"
YEAR = "2024"
MONTH = "01"

# The default player's name as it appears in game records.
DISPLAY_NAME = "Zorvantide"

# The schema that exposes the silver and gold tables to SQL clients.
SQL_SCHEMA = "analytics"

# Run timestamp for the ``query_*`` entry points, fixed to make their results reproducible.
RUN_TIME = datetime(2024, 2, 1)

# Models are trained on games before this cutoff and evaluated on games at or after it.
HOLDOUT_START = datetime(2023, 12, 1)

# The accounts that the erasure query removes.
CLOSED_ACCOUNTS = ("quillowrook", "brenwyx_owl")

# The later run timestamp and the waived rules used by the query that reprocesses rejected documents.
REPROCESS_TIME = datetime(2034, 1, 1)
WAIVED_RULES = ("bad_rating", "bad_start_time")
