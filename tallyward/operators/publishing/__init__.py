"""Operators that format results for readers and web maps."""
