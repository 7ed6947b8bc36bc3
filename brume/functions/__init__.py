"""Column expressions: time text, calendar fields, landing paths, JSON type checks."""
