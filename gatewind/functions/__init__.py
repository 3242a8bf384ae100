"""Column expressions for string parsing, wall-clock arithmetic and flags."""
