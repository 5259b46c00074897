"""Ingestion of CSV files and text exports into typed order records."""
