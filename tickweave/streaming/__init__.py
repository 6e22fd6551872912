"""Structured Streaming counterparts of the intraday jobs."""
