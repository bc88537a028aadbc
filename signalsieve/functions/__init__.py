"""Column expressions and executor-side array utilities."""
