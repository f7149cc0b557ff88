"""Standalone batch jobs that read the source tables, run an operator and store its result."""
