"""Column expressions: date ranges, exact amounts, CSV text handling."""
