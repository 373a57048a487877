"""Column expressions for text cleaning, score arrays and seeded sampling."""
