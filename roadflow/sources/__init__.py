"""Readers and writers: Parquet tables, the CSV export, landed JSON Lines and relational databases."""
