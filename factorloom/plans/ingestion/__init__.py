"""Ingestion of landed provider files into raw tables."""
