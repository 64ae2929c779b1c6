"""Readers and writers for input tables, CSV exports, reports and tables that support upserts."""
