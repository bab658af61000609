"""Entity resolution beyond the exact match key: fuzzy matching, transitive rule matching and a trained classifier."""
