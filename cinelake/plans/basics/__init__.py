"""Base views of titles, people and credits, used by all other jobs."""
