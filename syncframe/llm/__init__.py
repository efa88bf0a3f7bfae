"""Operators for preparing language-model training data: deduplication, filtering, scoring, mixing and packing."""
