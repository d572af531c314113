"""Tests for the rookery package."""
