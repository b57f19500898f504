"""Analytical and operational queries over facts, fetch runs and settings."""
