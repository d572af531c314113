"""Analyses of PGN game records: tags, moves, clocks, openings and positions."""
