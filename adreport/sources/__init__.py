"""Data sources: input tables, page files and the advertising API."""
