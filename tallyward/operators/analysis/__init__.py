"""Vote aggregation and comparison: summaries, winners, turnout and canvass checks."""
