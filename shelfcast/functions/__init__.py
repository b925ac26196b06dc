"""Column expressions: calendar attributes, holidays and seasonal factors."""
