"""Precinct boundaries, boundary changes over time, and spatial analysis of results."""
