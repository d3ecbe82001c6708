"""Ingest delivered CSV files and indicator series into staging tables."""
