"""Table storage with safe overwrites, and scratch space for intermediate results."""
