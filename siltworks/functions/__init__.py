"""Column expressions: strict parsers for dates, numbers and JSON values, and simple business rules."""
