"""Column expressions: JSON, time, value checks and small numeric helpers."""
