"""Column expressions for parsing and normalizing cells, names and text."""
