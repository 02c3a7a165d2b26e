"""Analyses that go beyond the two reports: genres, casts, careers, teams and the ratings feed."""
