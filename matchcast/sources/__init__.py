"""Readers and writers for the inputs and outputs of the jobs."""
