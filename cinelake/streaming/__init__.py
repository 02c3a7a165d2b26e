"""Streaming jobs that update tables and rankings as titles, credits and ratings arrive.

Each job stores its tables and checkpoint under its ``home`` directory. It can run continuously or
as a periodic incremental job. Both modes process each input exactly once, even across failures.
"""
