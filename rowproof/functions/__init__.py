"""Column expressions: parsers, money arithmetic, ratios, seeded random values and text helpers."""
