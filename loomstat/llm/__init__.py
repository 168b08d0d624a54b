"""Operators for preparing language-model training data: cleaning, near-duplicates, mixing, packing."""
