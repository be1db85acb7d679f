"""Composite jobs: the predictions and history tables and their reports."""
