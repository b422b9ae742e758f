"""Column expressions for text, numbers, timestamps, JSON fields and daily budgets."""
