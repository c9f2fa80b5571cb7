"""Sinks of the tidemark engine."""
