"""Column expressions for time arithmetic, SLOs, order statistics and strict JSON parsing."""
