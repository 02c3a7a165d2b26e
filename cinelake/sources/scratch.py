"""Materialise intermediate results on shared storage so they survive executor loss.

Results are stored under ``spark.checkpoint.dir`` and deleted when the application exits. They are
written as Parquet rather than as RDD checkpoints, so downstream plans get column pruning and
accurate size statistics.
"""

import atexit
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from cinelake.sources.folders import ManagedFolder

_SCOPE: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def get_shared_root(spark: SparkSession) -> str:
    """Return the shared checkpoint directory. It may be left unset only in local mode."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="cinelake-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, prefix: str) -> ManagedFolder:
    """Return a new, empty scratch folder on shared storage."""
    folder = ManagedFolder(
        spark, f"{get_shared_root(spark)}/{prefix}-{uuid.uuid4().hex}"
    )
    if scope := _SCOPE.get():
        scope.callback(folder.remove)
    return folder


def register_cleanup(callback: Callable[[], None]) -> None:
    """Run ``callback`` when the active ``scratch_scope`` exits, or at shutdown if there is none."""
    scope = _SCOPE.get()
    (scope.callback if scope else atexit.register)(callback)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the scratch folders and databases created inside the block.

    DataFrames that were built inside the block must not be used after it.
    """
    with ExitStack() as scope:
        scope.callback(_SCOPE.reset, _SCOPE.set(scope))
        yield


@dataclass(frozen=True)
class MaterialisedResult:
    """A materialised DataFrame, with the row count and metrics observed during the write."""

    rows: DataFrame
    count: int
    metrics: dict[str, Any]
    folder: ManagedFolder

    def release(self) -> None:
        """Delete the files. Neither ``rows`` nor any plan derived from it may run afterwards."""
        self.folder.remove()


def save(df: DataFrame, **metrics: Column) -> MaterialisedResult:
    """Materialise ``df``, computing its row count and ``metrics`` in the same pass."""
    observation = Observation()
    metric_exprs = [expr.alias(name) for name, expr in metrics.items()]
    observed = df.observe(observation, F.count(F.lit(1)).alias("_count"), *metric_exprs)
    folder = create_scratch_folder(df.sparkSession, "rows")
    materialised = _write_and_read_back(observed, folder)
    metric_values = dict(observation.get)
    return MaterialisedResult(
        materialised, metric_values.pop("_count"), metric_values, folder
    )


def materialise(df: DataFrame) -> DataFrame:
    """Eagerly write ``df`` to scratch storage to avoid recomputation and truncate its lineage."""
    return _write_and_read_back(df, create_scratch_folder(df.sparkSession, "rows"))


def _write_and_read_back(df: DataFrame, folder: ManagedFolder) -> DataFrame:
    df.write.mode("append").parquet(folder.path)
    return df.sparkSession.read.schema(df.schema).parquet(folder.path)


def read_union(results: list[MaterialisedResult]) -> DataFrame:
    """Read the union of ``results`` in a single scan. They must all have the same schema."""
    first_df = results[0].rows
    paths = [result.folder.path for result in results]
    return first_df.sparkSession.read.schema(first_df.schema).parquet(*paths)
