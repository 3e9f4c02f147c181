"""Structured Streaming ingestion of the event topic into the bronze table."""
