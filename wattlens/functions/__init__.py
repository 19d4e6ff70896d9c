"""Column expressions shared by the analytics: parsing, rounding, labels, colours."""
