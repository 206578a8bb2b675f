"""Column expressions for text, names, paper ids and dates."""
