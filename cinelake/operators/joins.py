"""Skew-tolerant joins for a left side that may contain hot keys."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinelake.operators.keys import Keys, as_key_list
from cinelake.sources.scratch import MaterialisedResult, save

MAX_BROADCAST_ROWS = 500_000
MAX_BROADCAST_BYTES = 16 * 1024 * 1024

_FILTERING_JOINS = ("left_semi", "left_anti")


def lookup(
    rows: DataFrame, table: DataFrame, on: Keys, how: str = "inner"
) -> DataFrame:
    """Join ``table`` to ``rows`` so that adaptive query execution can split a hot key of ``rows``.

    Spark splits a skewed partition only if both sides come directly from a shuffle and no later
    operator depends on their partitioning. With ``=`` it therefore skips the split whenever the
    same key is aggregated or joined just before or after. ``<=>`` gives the join its own
    partitioning, which removes both restrictions. It also makes null keys match each other.

    Two consecutive lookups that add columns on the same key would share their partitioning again,
    so join the two tables to each other first.
    """
    aliases = {key: f"_lookup_{key}" for key in as_key_list(on)}
    conditions = [F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()]
    if how in _FILTERING_JOINS:
        key, alias = next(iter(aliases.items()))
        conditions.append(_dummy_join_key(key, how) == _dummy_join_key(alias, how))
    return rows.join(table.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def _dummy_join_key(key: str, how: str) -> Column:
    """Build a no-op key so a semi or anti join is partitioned differently from adjacent lookups."""
    return F.when(F.isnull(key), _FILTERING_JOINS.index(how)).otherwise(-1)


def upsert_by_key(rows: DataFrame, updates: DataFrame, key: str) -> DataFrame:
    """Upsert ``updates`` into ``rows``, replacing all existing rows with a matching ``key``."""
    return lookup(rows, updates.select(key).distinct(), key, "left_anti").unionByName(
        updates
    )


def broadcast_if_small(table: MaterialisedResult, bytes_per_row: int = 0) -> DataFrame:
    """Return the materialised rows with a broadcast hint if their count and size are within limits.

    Otherwise, hint a sort-merge join. Without a hint, Spark would rely on file size, which is a
    poor estimate for data that compresses well. For wide rows, pass the in-memory size of one row
    as ``bytes_per_row``.
    """
    n_bytes = max(table.folder.size_in_bytes(), table.count * bytes_per_row)
    can_broadcast = table.count <= MAX_BROADCAST_ROWS and n_bytes <= MAX_BROADCAST_BYTES
    return F.broadcast(table.rows) if can_broadcast else table.rows.hint("merge")


def lookup_summary(
    rows: DataFrame, summary: DataFrame, on: Keys, how: str = "inner"
) -> DataFrame:
    """Run ``lookup`` against a table expected to be small, such as one row per decade or file.

    The table is materialised and measured first. If it is small, it is broadcast and ``rows`` is
    not shuffled; otherwise this falls back to a regular ``lookup``.
    """
    return lookup(rows, broadcast_if_small(save(summary)), on, how)
