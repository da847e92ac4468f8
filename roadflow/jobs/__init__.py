"""Batch jobs that create and maintain tables. A failed job never leaves a table partially written."""
