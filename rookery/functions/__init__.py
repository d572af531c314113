"""Column expressions for timestamps, exact ratios, game results, JSON values and game records."""
