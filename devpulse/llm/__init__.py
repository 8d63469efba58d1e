"""Operators for preparing text corpora: archives, extraction, filters, deduplication, tokens.

Each module holds one operator over DataFrames; ``queries`` applies them to whole tables.
"""
