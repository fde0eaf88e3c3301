"""Column expressions used by the operators: decoding, measures and text."""
