"""Reports built from the catalogue: rankings and actor profiles."""
