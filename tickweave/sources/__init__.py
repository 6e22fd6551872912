"""Readers of the market tables and landed vendor payloads, and table sinks."""
