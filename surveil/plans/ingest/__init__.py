"""Ingestion of raw extracts and delivered files into clean, typed tables."""
