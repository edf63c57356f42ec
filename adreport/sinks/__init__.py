"""Data sinks: atomically published tables and JSON output."""
