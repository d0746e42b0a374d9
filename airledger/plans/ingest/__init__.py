"""Ingestion jobs that publish raw polls, validate messages and maintain the bronze history."""
