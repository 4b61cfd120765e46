"""Operators for preparing language-model training text: fingerprints, deduplication, mixing, scoring."""
