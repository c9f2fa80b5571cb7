"""Plans of the tidemark engine."""
