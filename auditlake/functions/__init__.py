"""Column expressions for text, UTC timestamps and JSON values."""
