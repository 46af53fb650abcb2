"""Structured Streaming versions of the audit, archive, standby and login-alert jobs."""
