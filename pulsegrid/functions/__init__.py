"""Column expressions: JSON field extraction, ISO-8601 times, measurements."""
