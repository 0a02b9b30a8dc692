"""Operators for preparing language-model training data: search, packing, filtering, tokens and de-duplication."""
