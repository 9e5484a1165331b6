"""Parsing and cleaning of raw input: the catalog, contest files, boundary layers and recounts."""
