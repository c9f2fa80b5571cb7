"""Operators of the tidemark engine."""
