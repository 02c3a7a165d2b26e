"""Time ordering of events per key, including hot keys that are too large for a single task."""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinelake.functions.times import period_number
from cinelake.sources.scratch import materialise

MAX_EVENTS_PER_TASK = 100_000
# Only the hottest keys are bucketed by time. Any other key holds under 1/10,000 of the events.
_MAX_HOT_KEYS = 10_000
# Short enough to bound the events per bucket, long enough to bound the buckets per key.
_TIME_BUCKET = timedelta(minutes=1)


@dataclass(frozen=True)
class Timelines:
    """Event sequences per ``key``, ordered by ``time``, which must be unique within a key."""

    key: str
    time: str
    busy_keys: tuple = ()

    @classmethod
    def measure(
        cls,
        events: DataFrame,
        key_col: str,
        time_col: str,
        max_events: int = MAX_EVENTS_PER_TASK,
    ) -> "Timelines":
        """Count events per key to detect hot keys that must be split across tasks."""
        counts = events.groupBy(key_col).count().where(F.col("count") > max_events)
        hot_key_rows = counts.orderBy(F.desc("count")).take(_MAX_HOT_KEYS)
        return cls(key_col, time_col, tuple(row[key_col] for row in hot_key_rows))

    def link(self, events: DataFrame, value_cols: list[str]) -> DataFrame:
        """Annotate each event with its position and adjacent events within its key.

        Adds ``n_before`` and ``n_after``, the counts of earlier and later events, and the structs
        ``previous`` and ``next`` with the ``value_cols`` of the adjacent events, or null if absent.
        """
        if not self.busy_keys:
            return self._link_within(events, [self.key], value_cols)
        events = materialise(events)
        is_hot_key = F.col(self.key).isin(*self.busy_keys)
        non_skewed = self._link_within(
            events.where(~is_hot_key), [self.key], value_cols
        )
        return non_skewed.unionByName(
            self._link_in_slices(events.where(is_hot_key), value_cols)
        )

    def _link_within(
        self, events: DataFrame, group_cols: list[str], value_cols: list[str]
    ) -> DataFrame:
        ordered_window = Window.partitionBy(*group_cols).orderBy(self.time)
        full_window = ordered_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        row_number = F.row_number().over(ordered_window).cast("bigint")
        return events.withColumns(
            {
                "n_before": row_number - 1,
                "n_after": F.count("*").over(full_window) - row_number,
                "previous": F.lag(F.struct(*value_cols)).over(ordered_window),
                "next": F.lead(F.struct(*value_cols)).over(ordered_window),
            }
        )

    def _link_in_slices(self, events: DataFrame, value_cols: list[str]) -> DataFrame:
        """Link events within time buckets, then across buckets using one summary row per bucket."""
        group_cols = [self.key, "_slice"]
        bucketed = events.withColumn("_slice", period_number(self.time, _TIME_BUCKET))
        summaries = bucketed.groupBy(*group_cols).agg(
            F.count("*").alias("n"),
            F.min_by(F.struct(*value_cols), self.time).alias("first"),
            F.max_by(F.struct(*value_cols), self.time).alias("last"),
        )
        full_window = Window.partitionBy(self.key)
        ordered_window = full_window.orderBy("_slice")
        running_count = F.sum("n").over(ordered_window)
        boundaries = summaries.select(
            *group_cols,
            (running_count - F.col("n")).alias("_n_before"),
            (F.sum("n").over(full_window) - running_count).alias("_n_after"),
            F.lag("last").over(ordered_window).alias("_previous"),
            F.lead("first").over(ordered_window).alias("_next"),
        )
        linked = self._link_within(bucketed, group_cols, value_cols).join(
            boundaries, group_cols
        )
        return linked.select(
            *events.columns,
            (F.col("n_before") + F.col("_n_before")).alias("n_before"),
            (F.col("n_after") + F.col("_n_after")).alias("n_after"),
            F.coalesce("previous", "_previous").alias("previous"),
            F.coalesce("next", "_next").alias("next"),
        )
