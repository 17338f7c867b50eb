"""Column expressions: raw value parsing, text helpers and aggregate measures."""
