"""Column expressions for time arithmetic, windows, metric keys and JSON payloads."""
