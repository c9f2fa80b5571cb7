"""Sources of the tidemark engine."""
