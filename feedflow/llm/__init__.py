"""Operators for preparing language-model training text: filtering, near-duplicate
search, personal data, scoring, tokenized files, packing and sharding."""
