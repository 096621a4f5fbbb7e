"""Structured Streaming jobs that incrementally update the raw layer and output tables."""
