"""Data sources and sinks: input table definitions and job output storage."""
