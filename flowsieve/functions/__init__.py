"""Column expressions. Nothing here starts a job or runs Python for a row."""
