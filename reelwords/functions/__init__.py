"""Column expressions and small per-row helpers that run on executors."""
