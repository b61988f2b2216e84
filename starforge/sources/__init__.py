"""Readers and writers for raw inputs and produced tables."""
