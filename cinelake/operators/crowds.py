"""Hot key detection, so that the few very large groups can use a different plan from the rest."""

from collections.abc import Mapping
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelake.operators.joins import broadcast_if_small, lookup
from cinelake.operators.keys import Keys, as_key_list
from cinelake.sources.scratch import MaterialisedResult, save

# A group with more rows than this is never collected into one list or paired in one task.
HOT_KEY_THRESHOLD = 512


@dataclass(frozen=True)
class Crowds:
    """Hot keys: groups with more than ``max_rows`` rows. Falsy if empty, which is typical."""

    keys: list[str]
    max_rows: int
    sizes: MaterialisedResult

    @classmethod
    def find(
        cls, df: DataFrame, group_keys: Keys, max_rows: int = HOT_KEY_THRESHOLD
    ) -> "Crowds":
        """Find hot keys by counting the rows in each group. Reads only the key columns."""
        keys = as_key_list(group_keys)
        sizes = df.groupBy(keys).agg(F.count("*").alias("_size"))
        return cls(keys, max_rows, save(sizes.where(F.col("_size") > max_rows)))

    def __bool__(self) -> bool:
        return self.sizes.count > 0

    def largest(self, n: int, members: DataFrame) -> "Crowds":
        """Return the ``n`` hot keys with the most distinct rows in ``members``."""
        if self.sizes.count <= n:
            return self
        distinct_members = self.inside(members).distinct()
        sizes = distinct_members.groupBy(self.keys).agg(F.count("*").alias("_size"))
        return replace(
            self, sizes=save(sizes.orderBy(F.desc("_size"), *self.keys).limit(n))
        )

    def inside(self, df: DataFrame) -> DataFrame:
        """Return the rows that match one of these hot keys."""
        return lookup(df, broadcast_if_small(self.sizes), self.keys, "left_semi")

    def outside(self, df: DataFrame) -> DataFrame:
        """Return the rows that match none of these hot keys."""
        if not self:
            return df
        return lookup(df, broadcast_if_small(self.sizes), self.keys, "left_anti")

    def add_reunions(
        self, cooccurrences: DataFrame, members: Mapping[str, DataFrame]
    ) -> DataFrame:
        """Extend co-occurrences found ``outside`` with those of the same members in the hot groups.

        Members required to co-occur in ``n`` groups also co-occur outside any ``n - 1`` given ones,
        so that many hot groups never need to be expanded into pairs. ``members`` maps each member
        column of ``cooccurrences`` to its source DataFrame (group keys, then member).
        """
        cooccurrences = cooccurrences.select(*self.keys, *members)
        if not self:
            return cooccurrences
        hot_cooccurrences = cooccurrences.drop(*self.keys).distinct()
        for column, df in members.items():
            hot_members = self.inside(df).toDF(*self.keys, column).distinct()
            join_keys = [
                name
                for name in hot_members.columns
                if name in hot_cooccurrences.columns
            ]
            hot_cooccurrences = lookup(hot_cooccurrences, hot_members, join_keys)
        return cooccurrences.unionByName(hot_cooccurrences)
