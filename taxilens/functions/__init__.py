"""Column expressions: row tests, period labels, ratios, shares and zone labels."""
