"""Replay stored rows through a streaming job for backfills and testing."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.session import clone_session
from cinelake.sources.folders import Folder
from cinelake.sources.scratch import create_scratch_folder
from cinelake.streaming.job import StreamJob

N_DELIVERIES = 3
_ROWS_PER_STATE_PARTITION = 100_000


def replay(
    df: DataFrame,
    job: StreamJob,
    in_order_of: str | None = None,
    n_deliveries: int = N_DELIVERIES,
) -> DataFrame:
    """Split ``df`` into deliveries, stream them through the job, and return its result.

    If ``in_order_of`` names a timestamp column, the deliveries are ordered by that column.
    """
    spark = _create_replay_session(df)
    if in_order_of:
        delivery_id = _time_quantile_bucket(df, in_order_of, n_deliveries)
    else:
        delivery_id = F.monotonically_increasing_id() % n_deliveries
    staging = create_scratch_folder(spark, "waiting")
    df.withColumn("delivery", delivery_id).write.parquet(
        staging.path, "append", "delivery"
    )

    def read_stream(input_dir: str) -> DataFrame:
        return spark.readStream.schema(df.schema).parquet(
            input_dir, recursiveFileLookup=True
        )

    return process_deliveries(
        [staging.glob(f"delivery={n}") for n in range(n_deliveries)], job, read_stream
    )


def process_deliveries(
    deliveries: list[list[str]], job: StreamJob, read_stream: Callable[[str], DataFrame]
) -> DataFrame:
    """Move each delivery's scratch folders into the stream's input directory and run the job.

    The job stops after every delivery and resumes from its checkpoint, as it would on a schedule.
    """
    input_dir = create_scratch_folder(job.spark, "inbox").path
    for folders in filter(None, deliveries):
        for folder in folders:
            Folder(job.spark, folder).move_to(
                f"{input_dir}/{folder.rpartition('/')[2]}"
            )
        job.catch_up(read_stream(input_dir))
    return job.result()


def _create_replay_session(df: DataFrame) -> SparkSession:
    """Clone the session of ``df``, capping shuffle partitions by input size and parallelism.

    State partitions are never coalesced, and each writes files in every batch.
    """
    spark = df.sparkSession
    needed = max(
        df.count() // _ROWS_PER_STATE_PARTITION, spark.sparkContext.defaultParallelism
    )
    configured = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return clone_session(
        spark, {"spark.sql.shuffle.partitions": min(needed, configured)}
    )


def _time_quantile_bucket(df: DataFrame, time_col: str, n_buckets: int) -> Column:
    """Assign each row to one of ``n_buckets`` consecutive time ranges with similar row counts."""
    micros = F.unix_micros(time_col)
    percentiles = [(n + 1) / n_buckets for n in range(n_buckets)]
    upper_bounds = (
        df.agg(F.percentile_approx(micros, percentiles, 100)).first()[0] or []
    )
    return sum(((micros > bound).cast("int") for bound in upper_bounds[:-1]), F.lit(0))
