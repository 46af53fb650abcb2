"""Readers and writers for extracts, published tables, backups, log archives, CSV and SQL text."""
