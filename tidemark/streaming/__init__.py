"""Streaming of the tidemark engine."""
