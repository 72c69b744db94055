"""Row-level and aggregate column expressions, plus shared NumPy helpers that run on executors."""
