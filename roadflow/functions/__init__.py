"""Column expressions. All of them run in the JVM and never raise on bad data."""
