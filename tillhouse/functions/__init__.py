"""Column expressions: parsing, money, dates and text."""
