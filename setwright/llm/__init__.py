"""LLM training data preparation: filtering, deduplication, search, mixing and tokenization.

Nothing else in the library depends on this package.
"""
