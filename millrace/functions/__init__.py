"""Column expressions for strings, UTC timestamps and cryptography, using only Spark's built-in functions."""
