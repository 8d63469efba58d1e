"""Operators: parsing, normalisation, first-arrival dedup, insert-if-absent merges and checks."""
