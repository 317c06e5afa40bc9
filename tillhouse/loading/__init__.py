"""Exactly-once ingestion of CSV files from the landing area into the raw tables."""
