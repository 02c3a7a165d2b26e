"""Streaming jobs for the ratings feed, which can have late, out-of-order and duplicate readings."""

from datetime import timedelta
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.functions.ratings import (
    mean_rating_from_totals,
    merged_rating_totals,
    rating_totals,
)
from cinelake.functions.times import to_microseconds, period_number, utc_date
from cinelake.operators.joins import broadcast_if_small, lookup
from cinelake.operators.sequences import Timelines
from cinelake.plans.basics.titles import where_present
from cinelake.plans.insights.feed import get_latest_readings, deduplicate_by_event_time
from cinelake.registry import query
from cinelake.sources.catalogue import DataFolder
from cinelake.sources.schemas import READINGS
from cinelake.sources.scratch import materialise, save, create_scratch_folder
from cinelake.streaming.job import INITIAL_VERSION, MergingJob
from cinelake.streaming.replay import replay

# A reading is late if it is received more than this long after it was observed.
LATENESS_THRESHOLD = timedelta(hours=24)
# Expected out-of-orderness in ``received_at``. Exceeding it slows the job but never drops rows.
MAX_OUT_OF_ORDERNESS = timedelta(hours=1)
JUMP_THRESHOLD = Decimal("0.5")


def is_late() -> Column:
    return F.unix_micros("received_at") - F.unix_micros(
        "observed_at"
    ) > to_microseconds(LATENESS_THRESHOLD)


class ReadingDeduplicator:
    """Deduplicates readings across batches, in any arrival order, by tracking processed ids.

    A redelivered reading keeps its original ``received_at``. Ids are therefore keyed by received
    hour, and a batch reads only the ids for its own hours, regardless of their age.
    """

    _KEYS = ["received_hour", "update_id"]

    def __init__(self, job: MergingJob):
        self._taken = job.table(
            "receipts", "received_hour bigint, update_id bigint", self._KEYS
        )

    def first_deliveries(self, batch: DataFrame, version: int) -> DataFrame:
        """Return the distinct readings not seen in earlier batches, and record their ids."""
        hour = period_number("received_at", timedelta(hours=1))
        readings = batch.withColumn("received_hour", hour)
        seen_ids = self._taken.read(
            version - 1, only=readings.select("received_hour").distinct()
        )
        new_readings = materialise(
            readings.distinct().join(seen_ids, self._KEYS, "left_anti")
        )
        self._taken.append(new_readings, version)
        return new_readings.select(batch.columns)


class CurrentRatings(MergingJob):
    """Upserts each title's latest reading into the ratings table, ignoring stale readings."""

    output_mode = "update"

    def __init__(self, spark: SparkSession, home: str, ratings: DataFrame):
        super().__init__(spark, home)
        self.ratings = self.table(
            "ratings",
            "tconst string, averagerating decimal(10,1), numvotes int, "
            "observed_at timestamp, update_id bigint",
            "tconst",
        )
        self.ratings.replace(ratings, INITIAL_VERSION)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return get_latest_readings(stream, "tconst")

    def apply(self, batch: DataFrame, version: int) -> None:
        self.ratings.merge(batch, version)

    def result(self) -> DataFrame:
        return self.ratings.read()


class DailyActivity(MergingJob):
    """Aggregates readings by UTC day and title type, also storing late ones in ``late_readings``.

    Daily totals are never finalised, because late readings are counted regardless of their delay.
    """

    _DAY = ["observed_day", "titletype"]

    def __init__(self, spark: SparkSession, home: str, titles: DataFrame):
        super().__init__(spark, home)
        self.types = self.fixed_table(
            "types", titles.select("tconst", "titletype"), "tconst"
        )
        self.receipts = ReadingDeduplicator(self)
        self.late_readings = self.table("late_readings", READINGS, "update_id")
        self.days = self.table(
            "days",
            "observed_day date, titletype string, n_on_time bigint, n_late bigint, "
            "n_rated bigint, total_tenths bigint",
            self._DAY,
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream

    def apply(self, batch: DataFrame, version: int) -> None:
        batch = self.receipts.first_deliveries(batch, version)
        self.late_readings.append(batch.where(is_late()), version)
        batch_totals = materialise(
            lookup(
                batch,
                self.types.read(only=batch.select("tconst").distinct()),
                "tconst",
                "left",
            )
            .withColumn("on_time_rating", F.when(~is_late(), F.col("averagerating")))
            .groupBy(utc_date("observed_at").alias("observed_day"), "titletype")
            .agg(
                F.count_if(~is_late()).alias("n_on_time"),
                F.count_if(is_late()).alias("n_late"),
                *rating_totals("on_time_rating"),
            )
        )
        counts = [F.sum(name).alias(name) for name in ("n_on_time", "n_late")]
        previous_totals = self.days.read(
            version - 1, only=batch_totals.select(self._DAY)
        )
        affected_days = previous_totals.unionByName(batch_totals).groupBy(self._DAY)
        self.days.merge(affected_days.agg(*counts, *merged_rating_totals()), version)

    def result(self) -> DataFrame:
        return self.days.read().select(
            *self._DAY, "n_on_time", "n_late", mean_rating_from_totals()
        )


class RatingJumps(MergingJob):
    """Alerts on on-time readings that differ from the previous one by at least ``jump_size``.

    Alerts are emitted immediately, without waiting a day for delayed readings. If an earlier
    reading arrives afterwards, the alert is updated or retracted, so the table always reflects the
    data received so far. To support this, ``recent`` holds each title's readings that are likely
    to get a new neighbour. It is a table because a state store would send a hot key to one task.
    If a reading predates all of them, its title's alerts are recomputed from ``history``.
    """

    _INSTANT = ["tconst", "observed_at"]

    def __init__(
        self, spark: SparkSession, home: str, jump_size: Decimal = JUMP_THRESHOLD
    ):
        super().__init__(spark, home)
        self.jump_size = jump_size
        base_schema = "update_id bigint, tconst string, observed_at timestamp"
        rating_schema = f"{base_schema}, averagerating decimal(10,1)"
        self.receipts = ReadingDeduplicator(self)
        self.recent = self.table("recent", rating_schema, "tconst")
        self.history = self.table("history", rating_schema, ["tconst", "update_id"])
        self.alerts = self.table(
            "alerts",
            f"{base_schema}, previous_rating decimal(10,1), averagerating decimal(10,1)",
            self._INSTANT,
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return where_present(stream, "averagerating").where(~is_late())

    def apply(self, batch: DataFrame, version: int) -> None:
        batch = self.receipts.first_deliveries(batch, version)
        self.history.append(batch, version)
        readings = materialise(self._with_neighbours(batch, version))
        timelines = Timelines.measure(readings, "tconst", "observed_at")
        linked = materialise(
            timelines.link(
                deduplicate_by_event_time(readings), ["observed_at", "averagerating"]
            )
        ).withColumn("previous_rating", F.col("previous.averagerating"))

        # Null for a title's oldest retained reading, which was evaluated in an earlier batch.
        is_jump = (
            F.abs(F.col("averagerating") - F.col("previous_rating")) >= self.jump_size
        )
        retracted = self.alerts.read(
            version - 1, only=linked.where(~is_jump).select(self._INSTANT)
        )
        self.alerts.merge(linked.where(is_jump), version, deleted=retracted)

        max_received_at = batch.agg(F.max(F.unix_micros("received_at"))).scalar()
        watermark = max_received_at - to_microseconds(
            LATENESS_THRESHOLD + MAX_OUT_OF_ORDERNESS
        )
        is_recent = F.isnull("next") | (F.unix_micros("next.observed_at") >= watermark)
        self.recent.merge(linked.where(is_recent), version)

    def _with_neighbours(self, batch: DataFrame, version: int) -> DataFrame:
        """Union the batch with the stored readings of its titles.

        For each title, these go back at least to the reading preceding its earliest in the batch.
        """
        batch_start = batch.groupBy("tconst").agg(
            F.min("observed_at").alias("earliest")
        )
        recent = materialise(
            self.recent.read(version - 1, only=batch_start.select("tconst"))
        )
        recent_start = recent.groupBy("tconst").agg(
            F.min("observed_at").alias("oldest")
        )
        recompute_keys = save(
            batch_start.join(recent_start, "tconst")
            .where("earliest <= oldest")
            .select("tconst")
        )
        readings = recent.unionByName(batch.select(recent.columns))
        if not recompute_keys.count:
            return readings
        return readings.unionByName(
            self.history.read(version - 1, only=broadcast_if_small(recompute_keys))
        )

    def result(self) -> DataFrame:
        return self.alerts.read()


@query
def stream_rating_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert into the ratings table from a feed with late and duplicate readings."""
    data = DataFolder(spark, data_dir)
    job = CurrentRatings(spark, create_scratch_folder(spark, "job").path, data.ratings)
    return replay(data.readings, job, in_order_of="received_at")


@query
def stream_daily_rating_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate deduplicated readings by day and title type, counting late ones separately."""
    data = DataFolder(spark, data_dir)
    job = DailyActivity(spark, create_scratch_folder(spark, "job").path, data.titles)
    return replay(data.readings, job, in_order_of="received_at")


@query
def stream_rating_jumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert when a title's rating jumps between two readings, a sign of organised voting."""
    job = RatingJumps(spark, create_scratch_folder(spark, "job").path)
    return replay(DataFolder(spark, data_dir).readings, job, in_order_of="received_at")
