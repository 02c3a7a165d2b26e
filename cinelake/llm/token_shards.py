"""Sharded storage for a tokenized corpus, supporting full reads and search without decoding.

``<path>/shards`` holds one zstd-compressed Parquet file per shard. Each file has a single row with
the document ids, the document lengths and all tokens as a wavelet matrix. The consecutive shards
written by one task form a *part*. ``<path>/parts`` stores each part's start offset in the corpus.
It is written last, so a partially written corpus cannot be opened.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinelake.llm.arrays import Ragged
from cinelake.llm.tables import read_table, sanitize_text
from cinelake.llm.tasks import Batches, map_batches
from cinelake.llm.tokenizing import END_ID, Vocabulary
from cinelake.llm.wavelet import WaveletMatrix
from cinelake.operators.joins import lookup_summary
from cinelake.sources.scratch import create_scratch_folder

SHARD_TOKENS = 1 << 20

_SHARDS_SCHEMA = (
    "part int, start_in_part long, n_tokens long, doc_ids array<long>, lengths array<long>, "
    "planes binary"
)
_PARTS_SCHEMA = "part int, part_start long"


def write_token_shards(
    docs: DataFrame,
    path: str,
    vocabulary: Vocabulary,
    end_id: int = END_ID,
    shard_tokens: int = SHARD_TOKENS,
) -> "TokenShards":
    """Tokenize ``text``, append ``end_id`` to each document and write shards in ``doc_id`` order.

    A shard is closed once it reaches ``shard_tokens``; documents are never split across shards.
    Null or empty text is encoded as just ``end_id``. Every row is written, including duplicates:
    null ids sort first, and ties on id are broken by text hash. Other columns are ignored, and
    empty input produces an empty corpus. An existing corpus at ``path`` is not overwritten.
    """

    def build_shards(batches: Batches) -> Batches:
        partition_id = TaskContext.get().partitionId()
        start = 0
        for doc_ids, documents in _fill_shards(
            batches, vocabulary, end_id, shard_tokens
        ):
            matrix = WaveletMatrix.build(np.concatenate(documents))
            yield pa.record_batch(
                {
                    "part": pa.array([partition_id], pa.int32()),
                    "start_in_part": [start],
                    "n_tokens": [matrix.size],
                    "doc_ids": pa.array([doc_ids], pa.list_(pa.int64())),
                    "lengths": [list(map(len, documents))],
                    "planes": [matrix.to_bytes()],
                }
            )
            start += matrix.size

    # The last two keys let range partitioning spread a skewed id across several tasks.
    sort_keys = ["doc_id", "text_hash", "origin"]
    rows = docs.select("doc_id", sanitize_text().alias("text")).withColumns(
        {"text_hash": F.xxhash64("text"), "origin": F.spark_partition_id()}
    )
    ordered = rows.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    writer = map_batches(ordered, build_shards, _SHARDS_SCHEMA).write.option(
        "maxRecordsPerFile", 1
    )
    writer.parquet(f"{path}/shards", compression="zstd")

    shards = docs.sparkSession.read.schema(_SHARDS_SCHEMA).parquet(f"{path}/shards")
    # The unpartitioned window is safe because there is only one row per sort task.
    parts = shards.groupBy("part").agg(F.sum("n_tokens").alias("n"))
    part_start = F.sum("n").over(Window.orderBy("part")) - F.col("n")
    parts.select("part", part_start.alias("part_start")).write.parquet(f"{path}/parts")
    return TokenShards(docs.sparkSession, path)


def _fill_shards(
    batches: Batches, vocabulary: Vocabulary, end_id: int, shard_tokens: int
) -> Iterator[tuple[list[int | None], list[np.ndarray]]]:
    """Tokenize the documents and yield the document ids and token arrays for each shard."""
    doc_ids, documents, n_tokens = [], [], 0
    for batch in batches:
        encoded = (
            tokens
            for chunk in vocabulary.encode(batch["text"], end_id)
            for tokens in chunk
        )
        for doc_id, tokens in zip(batch["doc_id"].to_pylist(), encoded, strict=True):
            doc_ids.append(doc_id)
            documents.append(tokens)
            n_tokens += len(tokens)
            if n_tokens >= shard_tokens:
                yield doc_ids, documents
                doc_ids, documents, n_tokens = [], [], 0
    if documents:
        yield doc_ids, documents


@dataclass(frozen=True)
class _Shard:
    start: int
    doc_ids: pa.Array
    bounds: np.ndarray
    tokens: WaveletMatrix

    def describe(self, positions: np.ndarray, token_ids: np.ndarray) -> pa.RecordBatch:
        doc_indices = np.searchsorted(self.bounds, positions, "right") - 1
        return pa.record_batch(
            {
                "position": self.start + positions,
                "doc_id": self.doc_ids.take(doc_indices),
                "offset": positions - self.bounds[doc_indices],
                "token_id": token_ids,
            }
        )


class TokenShards:
    """Reader for ``write_token_shards`` output. Positions are zero-based corpus token offsets."""

    _TOKENS = "position long, doc_id long, offset long, token_id long"

    def __init__(self, spark: SparkSession, path: str):
        parts = spark.read.schema(_PARTS_SCHEMA).parquet(f"{path}/parts")
        shards = lookup_summary(
            spark.read.schema(_SHARDS_SCHEMA).parquet(f"{path}/shards"), parts, "part"
        )
        self._shards = shards.withColumn(
            "start", F.col("part_start") + F.col("start_in_part")
        )

    def documents(self) -> DataFrame:
        """Return ``doc_id``, ``start``, ``n_tokens`` and ``ids`` (packed little-endian uint32)."""

        def decode_shard(shard: _Shard) -> Batches:
            tokens = Ragged(shard.tokens.decode().astype("<u4"), shard.bounds)
            yield pa.record_batch(
                {
                    "doc_id": shard.doc_ids,
                    "start": shard.start + tokens.starts,
                    "n_tokens": tokens.lengths,
                    "ids": tokens.to_binary(),
                }
            )

        return _query_shards(
            self._shards,
            decode_shard,
            "doc_id long, start long, n_tokens long, ids binary",
        )

    def tokens_between(self, start: int, end: int) -> DataFrame:
        """Return the tokens at positions in ``[start, end)``.

        Columns are ``position``, ``doc_id``, ``offset`` (within the document) and ``token_id``.
        """

        def read_range(shard: _Shard) -> Batches:
            lower = max(start - shard.start, 0)
            upper = min(end - shard.start, shard.tokens.size)
            positions = np.arange(lower, upper)
            yield shard.describe(positions, shard.tokens.access(positions))

        overlaps = (F.col("start") < end) & (F.col("start") + F.col("n_tokens") > start)
        return _query_shards(self._shards.where(overlaps), read_range, self._TOKENS)

    def occurrences(self, token_ids: Sequence[int]) -> DataFrame:
        """Return every occurrence of the given tokens, with the schema of ``tokens_between``."""

        def find_tokens(shard: _Shard) -> Batches:
            for token_id in set(token_ids):
                positions = shard.tokens.occurrences(token_id)
                yield shard.describe(positions, np.full(len(positions), token_id))

        return _query_shards(self._shards, find_tokens, self._TOKENS)

    def counts(self, token_ids: Sequence[int]) -> DataFrame:
        """Return each given ``token_id`` with its ``count`` in the corpus."""

        def count_tokens(shard: _Shard) -> Batches:
            for token_id in set(token_ids):
                yield pa.record_batch(
                    {"token_id": [token_id], "n": [shard.tokens.count(token_id)]}
                )

        shard_counts = _query_shards(
            self._shards, count_tokens, "token_id long, n long"
        )
        return shard_counts.groupBy("token_id").agg(F.sum("n").alias("count"))


def _query_shards(
    shards: DataFrame, query_fn: Callable[[_Shard], Batches], schema: str
) -> DataFrame:
    def run_query(batches: Batches) -> Batches:
        for batch in batches:
            for start, doc_ids, lengths, planes in zip(*batch.columns):
                bounds = np.concatenate([[0], lengths.values.to_numpy().cumsum()])
                tokens = WaveletMatrix.from_bytes(planes.as_py(), int(bounds[-1]))
                yield from query_fn(
                    _Shard(start.as_py(), doc_ids.values, bounds, tokens)
                )

    return map_batches(
        shards.select("start", "doc_ids", "lengths", "planes"), run_query, schema
    )


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token shards, then read back their positions and compute checksums."""
    docs = read_table(spark, data_dir, "documents")
    corpus = write_token_shards(
        docs, create_scratch_folder(spark, "tokens").path, Vocabulary.load()
    )
    return corpus.documents().withColumn("ids_crc32", F.crc32("ids")).drop("ids")
