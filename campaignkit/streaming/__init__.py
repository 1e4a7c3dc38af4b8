"""Structured Streaming ingestion and running aggregates over message topics."""
