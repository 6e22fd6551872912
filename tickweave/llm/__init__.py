"""Preparation of language-model training text: filters, duplicates, mixing, tokens."""
