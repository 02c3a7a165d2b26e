"""Batch jobs.

Each module defines DataFrame transformations, followed by the named queries that apply them to a
data folder. Each package's ``sql`` module provides the equivalent DuckDB SQL, which the tests use
as a reference.
"""
