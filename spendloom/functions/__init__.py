"""Column expressions: text cleaning, pattern matching, amounts and dates."""
