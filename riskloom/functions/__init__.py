"""Column expressions and other per-row helpers."""
