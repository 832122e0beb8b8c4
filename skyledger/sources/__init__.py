"""Readers and writers for tables, files, the web service and databases."""
