"""Synthetic archives and naive reference implementations for the tests to compare against."""
