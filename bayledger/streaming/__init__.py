"""Structured Streaming jobs for ingestion and the live views maintained from it."""
