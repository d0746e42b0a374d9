"""Data quality checks for the feed, the topic and the stored tables."""
