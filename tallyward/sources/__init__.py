"""Readers and writers for the input archive, raw files and committed database tables."""
