"""Streaming ingestion of daily quote files as they arrive."""
