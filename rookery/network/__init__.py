"""Analyses of the player graph: rivals, pools, communities and rankings."""
