"""Column expressions for dates, measures and JSON text."""
