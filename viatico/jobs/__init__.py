"""Batch jobs that validate data, write tables and report the results."""
