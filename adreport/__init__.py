"""Spark pipelines that turn paginated advertising API responses into typed tables, audits and reports."""

__version__ = "0.1.0"
