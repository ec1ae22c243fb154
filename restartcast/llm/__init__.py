"""Operators for preparing language-model training data: scoring, mixing, search, privacy, deduplication, tokens."""
