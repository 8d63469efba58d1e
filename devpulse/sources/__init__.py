"""Readers for the raw archive objects and the stored lake tables."""
