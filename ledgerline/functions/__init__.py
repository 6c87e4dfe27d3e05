"""Column expressions: money arithmetic, lenient parsing, text cleaning, formatting."""
