"""Structured Streaming jobs that keep the league tables and their results current."""
