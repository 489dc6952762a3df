"""Column expressions: parsing, text, labels and geometry."""
