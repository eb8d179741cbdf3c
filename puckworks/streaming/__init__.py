"""Structured Streaming jobs that keep the cleaned tables and season totals current."""
