"""Reusable DataFrame operators: pattern matching joins, keys, pairing, recurrence, graphs."""
