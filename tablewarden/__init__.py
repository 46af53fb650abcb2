"""Spark jobs for data validation, backup and recovery, security and auditing of large relational tables."""

__version__ = "0.1.0"
