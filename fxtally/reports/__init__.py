"""Reports built from the cleaned tables."""
