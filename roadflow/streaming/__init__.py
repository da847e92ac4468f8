"""Structured Streaming jobs over landed files. Each job resumes after a restart without data loss or duplicates."""
