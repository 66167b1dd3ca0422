"""Column expressions: text cleaning, number and time parsing, fixed lookups."""
