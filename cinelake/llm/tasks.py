"""Helpers for running this package's NumPy code inside Spark tasks."""

import io
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator
from operator import length_hint
from pathlib import Path
from weakref import WeakSet

import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cinelake.llm.tables import sanitize_text
from cinelake.sources.folders import ManagedFolder
from cinelake.sources.scratch import get_shared_root

Batches = Iterator[pa.RecordBatch]

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
# Rows converted to Python objects at a time, and values buffered before converting back to Arrow.
_TUPLES_AT_ONCE, _VALUES_AT_ONCE = 1024, 1 << 20
_PACKAGE_DIR = Path(__file__).parents[1]
_PREPARED_CONTEXTS: WeakSet[SparkContext] = WeakSet()


def prepare_workers(spark: SparkSession) -> None:
    """Ship the library to executors and cap Arrow batches at 8 MB unless already configured.

    Spark's default suits short rows. With full documents, a task would hold several copies of a
    64 MB batch.
    """
    if _BATCH_BYTES_SETTING not in spark.conf.getAll:
        spark.conf.set(_BATCH_BYTES_SETTING, "8MB")
    _ship_library(spark)


def _ship_library(spark: SparkSession) -> None:
    """Make the library importable on executors, unless it was already loaded from an archive."""
    sc = spark.sparkContext
    if sc in _PREPARED_CONTEXTS or not _PACKAGE_DIR.is_dir():
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for source in _PACKAGE_DIR.rglob("*.py"):
            archive.writestr(
                source.relative_to(_PACKAGE_DIR.parent).as_posix(), source.read_bytes()
            )
    # Executors that start later also fetch the archive, so it must outlive any scratch scope.
    folder = ManagedFolder(spark, f"{get_shared_root(spark)}/code-{uuid.uuid4().hex}")
    sc.addPyFile(folder.write_file("cinelake-tasks.zip", zip_buffer.getvalue()))
    _PREPARED_CONTEXTS.add(sc)


def map_texts(
    func: Callable[[pa.Array], Iterable[pa.Array]], text: str | Column, result_type: str
) -> Column:
    """Apply ``func`` to the sanitized text column as an Arrow UDF.

    ``func`` takes a batch of texts and returns one value per text, in one or more chunks.
    """
    prepare_workers(SparkSession.active())

    @F.arrow_udf(result_type)
    def text_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from (pa.concat_arrays(list(func(texts))) for texts in batches)
        release_unused_memory()

    # Mark as nondeterministic to block predicate pushdown, which would evaluate the UDF twice.
    return text_udf.asNondeterministic()(sanitize_text(text))


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply ``func`` with ``mapInArrow``, making this package available on the executors."""
    prepare_workers(df.sparkSession)

    def process_partition(batches: Batches) -> Batches:
        yield from func(batches)
        release_unused_memory()

    return df.mapInArrow(process_partition, schema)


def map_rows(
    df: DataFrame, func: Callable[[Iterator[tuple]], Iterator[tuple]], schema: str
) -> DataFrame:
    """Like ``map_batches``, but ``func`` processes each partition's rows in order as tuples."""

    def iter_tuples(batches: Batches) -> Iterator[tuple]:
        for batch in batches:
            for start in range(0, len(batch), _TUPLES_AT_ONCE):
                yield from zip(
                    *batch.slice(start, _TUPLES_AT_ONCE).to_pydict().values()
                )

    return map_to_rows(df, lambda batches: func(iter_tuples(batches)), schema)


def map_to_rows(
    df: DataFrame, func: Callable[[Batches], Iterator[tuple]], schema: str
) -> DataFrame:
    """Like ``map_batches``, but ``func`` yields Python tuples."""
    row_type = pa.struct(to_arrow_schema(StructType.fromDDL(schema)))

    def count_values(row: tuple) -> int:
        return len(row) + sum(map(length_hint, row))

    def process_batches(batches: Batches) -> Batches:
        for results in batch_by_size(func(batches), count_values, _VALUES_AT_ONCE):
            yield pa.RecordBatch.from_struct_array(pa.array(results, row_type))

    return map_batches(df, process_batches, schema)


def batch_by_size[Item](
    items: Iterable[Item], size_fn: Callable[[Item], int], target_size: int
) -> Iterator[list[Item]]:
    """Batch items in order, yielding each batch once its total size reaches ``target_size``."""
    batch, batch_size = [], 0
    for item in items:
        batch.append(item)
        batch_size += size_fn(item)
        if batch_size >= target_size:
            yield batch
            batch, batch_size = [], 0
    if batch:
        yield batch


def release_unused_memory() -> None:
    """Release unused Arrow pool memory so that reused Python workers do not hold it while idle."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()
