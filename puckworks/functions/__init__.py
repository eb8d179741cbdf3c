"""Column expressions: parsing, labels, exact decimal rates and keys."""
