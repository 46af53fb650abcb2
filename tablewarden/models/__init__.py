"""Models that are trained on historical data, persisted, and used to score new rows."""
