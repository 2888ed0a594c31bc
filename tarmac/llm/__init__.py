"""Operators for preparing text as language-model training data."""
