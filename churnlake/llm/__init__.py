"""Operators for preparing language-model training text: scanning, deduplicating,
classifying, extracting and mixing documents."""
