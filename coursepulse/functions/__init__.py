"""Column expressions for timestamps, payload fields and records."""
