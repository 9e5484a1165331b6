"""Structured Streaming jobs for incoming files and election-night reports."""
