"""Ingestion of the publisher's gzipped dumps into typed warehouse tables."""
