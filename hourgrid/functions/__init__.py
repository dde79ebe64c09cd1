"""Column expressions: time parsing, calendar features, narrowing casts."""
