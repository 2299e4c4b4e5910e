"""Preparation of language-model training data: filtering, deduplication, search, tokens and packing."""
