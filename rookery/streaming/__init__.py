"""Structured Streaming jobs that keep the warehouse layers and their statistics up to date."""
