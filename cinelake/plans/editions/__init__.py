"""Incremental loads that apply a later edition of the dumps without a full reload.

Editions are numbered and applied at most once per table, so every job here is idempotent.
"""
