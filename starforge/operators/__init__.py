"""Reusable DataFrame operators: de-duplication, song matching, load policies, checks."""
