"""Data sources and sinks: tables, CSV files, zip archives and synthetic payments."""
