"""Column builders for text, dates and strict number parsing."""
