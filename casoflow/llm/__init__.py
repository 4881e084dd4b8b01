"""Operators for preparing language-model training data: text cleaning, de-duplication, search, tokens."""
