"""I/O for tables, files, the game service and SQL databases."""
