"""Spark ML models trained on the history."""
