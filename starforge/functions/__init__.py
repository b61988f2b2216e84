"""Column expressions: epoch and calendar conversion, keys, conformance, text."""
