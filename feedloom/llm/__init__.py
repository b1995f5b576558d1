"""Operators for preparing text corpora: cleaning, deduplication, search, scoring and encoding."""
