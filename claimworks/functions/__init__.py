"""Column expressions: dates, money, ratios and strict text parsing."""
