"""Schemas, readers and writers for the catalogue's text dumps and stored tables."""
