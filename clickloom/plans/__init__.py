"""Batch jobs that load, validate, maintain, export and report on the tables in a data directory."""
