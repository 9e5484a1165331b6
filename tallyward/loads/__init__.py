"""Safe database loads: stage, validate, commit, and resume after an interruption."""
