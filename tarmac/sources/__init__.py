"""Readers, payload parsing, catalog objects and writers."""
