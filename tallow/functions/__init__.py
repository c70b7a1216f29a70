"""Column expressions: parsing, geography, fraud rules, message codecs, trend weights, text."""
