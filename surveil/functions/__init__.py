"""Column expressions for cleaning individual values. None of them raises on malformed input."""
