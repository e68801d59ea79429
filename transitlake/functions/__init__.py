"""Column expressions for IDs, timestamps and stop lists. Each takes SQL column references."""
