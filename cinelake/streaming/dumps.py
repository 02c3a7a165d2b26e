"""Incremental ingestion of dump files as they arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from cinelake.plans.ingest.archive import restore_text
from cinelake.registry import query
from cinelake.sources.catalogue import DataFolder
from cinelake.sources.dump_files import read_dump_stream
from cinelake.sources.dump_rows import parse_rows
from cinelake.sources.folders import Folder
from cinelake.sources.schemas import CREDITS, DUMP_LINES, Dataset
from cinelake.sources.scratch import create_scratch_folder
from cinelake.streaming.job import StreamJob
from cinelake.streaming.replay import N_DELIVERIES, process_deliveries


class DumpLoader(StreamJob):
    """Append parsed rows from ``read_dump_stream`` to a Parquet table, with their source file name.

    The metadata logs of Spark's file source and file sink ensure each file is loaded exactly once.
    The table is stored at ``path`` if given, otherwise under ``home``.
    """

    def __init__(
        self, spark: SparkSession, home: str, dataset: Dataset, path: str | None = None
    ):
        super().__init__(spark, home)
        self.dataset = dataset
        self.folder = Folder(spark, path or f"{home}/{dataset.table_name}")
        self.folder.create()

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        parsed = parse_rows(stream, self.dataset, keep=["file_name"])
        return parsed.writeStream.format("parquet").option("path", self.folder.path)

    def result(self) -> DataFrame:
        schema = StructType([*self.dataset.schema, DUMP_LINES["file_name"]])
        return self.spark.read.schema(schema).parquet(self.folder.path)


@query
def stream_credit_dump_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each credits dump file into a typed table exactly once, as it arrives."""
    files = Folder(spark, restore_text(DataFolder(spark, data_dir), CREDITS)).glob(
        "file=*"
    )
    file_batches = [files[i::N_DELIVERIES] for i in range(N_DELIVERIES)]
    job = DumpLoader(spark, create_scratch_folder(spark, "job").path, CREDITS)
    return process_deliveries(
        file_batches, job, lambda input_dir: read_dump_stream(spark, input_dir)
    )
