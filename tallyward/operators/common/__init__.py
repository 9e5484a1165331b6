"""Domain-independent utilities for joins, row numbering, grouped operations and graphs."""
