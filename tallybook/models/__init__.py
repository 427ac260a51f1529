"""Spark ML models. Each is trained on historical data, saved, and reloaded for scoring."""
