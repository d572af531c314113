"""Player-level and population-level reports built from the silver and gold layers."""
