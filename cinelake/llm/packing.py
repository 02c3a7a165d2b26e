"""Pack tokenized documents into as few fixed-length training sequences as possible.

Only the histogram of piece lengths is collected to the driver. The resulting plan gives each length
a list of slots, and each piece is assigned a slot by its rank among pieces of that length. Ranks
are derived from per-task counts, so pieces are never sorted or grouped, even with skewed lengths.
"""

from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinelake.llm.arrays import Ragged, concat_ranges
from cinelake.llm.packing_plan import Plan, plan_sequences
from cinelake.llm.tables import read_table, sanitize_text
from cinelake.llm.tasks import Batches, map_batches
from cinelake.llm.tokenizing import END_ID, Vocabulary
from cinelake.operators.joins import lookup_summary
from cinelake.sources.scratch import materialise

SEQUENCE_TOKENS = 1024

_PIECES_SCHEMA = "doc_id long, piece int, start long, length long, ids binary, task int, rank_in_task long"


def pack_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    capacity: int = SEQUENCE_TOKENS,
    end_id: int = END_ID,
) -> DataFrame:
    """Split documents into pieces and assign each to a sequence of at most ``capacity`` tokens.

    Each document's full ``text`` is tokenized and followed by ``end_id``; null or empty text yields
    only that id. Only documents over ``capacity`` are split, and only the first piece may be short.
    Output columns are ``doc_id``, ``piece`` (0-based), ``start`` (within the document), ``length``,
    ``ids`` (little-endian 32-bit integers), ``sequence_id`` (0-based) and ``offset`` (no gaps).

    Every row is packed, including rows with null or duplicate ids. The placement of equal-length
    pieces depends on the input partitioning, but the number of sequences does not. Other columns
    are ignored, and empty input returns an empty result.
    """

    def tokenize_and_split(batches: Batches) -> Batches:
        running_counts = np.zeros(capacity + 1, np.int64)
        for batch in batches:
            doc_ids = batch["doc_id"].cast(pa.int64())
            for tokens in vocabulary.encode(batch["text"], end_id):
                yield _split_into_pieces(doc_ids[: len(tokens)], tokens, running_counts)
                doc_ids = doc_ids[len(tokens) :]

    texts = docs.select("doc_id", sanitize_text().alias("text"))
    pieces = materialise(map_batches(texts, tokenize_and_split, _PIECES_SCHEMA))
    task_counts = materialise(pieces.groupBy("length", "task").count())
    demand = np.zeros(capacity + 1, np.int64)
    for length, count in task_counts.groupBy("length").sum("count").collect():
        demand[length] = count
    broadcast_slots = docs.sparkSession.sparkContext.broadcast(
        _Places.of(plan_sequences(demand), demand)
    )

    @F.arrow_udf("sequence_id long, offset long")
    def lookup_slots(lengths: pa.Array, ranks: pa.Array) -> pa.Array:
        return broadcast_slots.value.find(lengths.to_numpy(), ranks.to_numpy())

    # Each length has at most one row per task, which bounds the window partition size.
    preceding_count = F.sum("count").over(
        Window.partitionBy("length").orderBy("task")
    ) - F.col("count")
    rank_offsets = task_counts.select(
        "length", "task", preceding_count.alias("in_earlier_tasks")
    )
    rank = F.col("in_earlier_tasks") + F.col("rank_in_task")
    ranked = lookup_summary(pieces, rank_offsets, ["length", "task"])
    assigned = ranked.withColumn("place", lookup_slots("length", rank))
    return assigned.select("doc_id", "piece", "start", "length", "ids", "place.*")


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with concatenated ``ids``, ``doc_ids`` and ``offsets``."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "ids"))
    ).alias("pieces")
    ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, piece_ids: F.concat(acc, piece_ids)
    )
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces)
        .select(
            "sequence_id",
            ids.alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )


def with_checksums(pieces: DataFrame) -> DataFrame:
    """Add an ``ids_crc32`` checksum so readers can verify ``ids``, and move ``ids`` to the end."""
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        *(checksum if name == "ids" else name for name in pieces.columns), "ids"
    )


def _split_into_pieces(
    doc_ids: pa.Array, tokens: Ragged, running_counts: np.ndarray
) -> pa.RecordBatch:
    """Split documents into pieces, updating the task's per-length ``running_counts`` in place."""
    capacity = len(running_counts) - 1
    n_pieces = -(-tokens.lengths // capacity)
    doc_indices = np.repeat(np.arange(len(tokens)), n_pieces)
    piece_indices = concat_ranges(0, n_pieces)
    ends = (
        tokens.lengths[doc_indices]
        - (n_pieces[doc_indices] - 1 - piece_indices) * capacity
    )
    lengths = np.minimum(ends, capacity)

    batch_counts = np.bincount(lengths, minlength=len(running_counts))
    ranks = np.empty_like(lengths)
    ranks[np.argsort(lengths, kind="stable")] = concat_ranges(
        running_counts, batch_counts
    )
    running_counts += batch_counts
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "piece": piece_indices.astype(np.int32),
            "start": ends - lengths,
            "length": lengths,
            "ids": Ragged.of_lengths(tokens.values.astype("<u4"), lengths).to_binary(),
            "task": np.full(len(lengths), TaskContext.get().partitionId(), np.int32),
            "rank_in_task": ranks,
        }
    )


@dataclass(frozen=True)
class _Places:
    """Index of a plan's slots, sorted by length, with one *run* per (pattern, length) pair."""

    first_of_length: np.ndarray
    first_of_run: np.ndarray
    runs: np.ndarray

    @classmethod
    def of(cls, plan: Plan, demand: np.ndarray) -> "_Places":
        runs, first_sequence = [], 0
        for pattern, count in sorted(plan.items()):
            offset = 0
            for length, n_copies in Counter(pattern).items():
                runs.append(
                    (length, count * n_copies, first_sequence, offset, n_copies)
                )
                offset += length * n_copies
            first_sequence += count
        run_table = np.array(sorted(runs), np.int64).reshape(-1, 5)
        run_sizes = run_table[:, 1]
        return cls(
            demand.cumsum() - demand, run_sizes.cumsum() - run_sizes, run_table[:, 2:]
        )

    def find(self, lengths: np.ndarray, ranks: np.ndarray) -> pa.Array:
        slots = self.first_of_length[lengths] + ranks
        run_indices = np.searchsorted(self.first_of_run, slots, "right") - 1
        first_sequences, offsets, n_copies = self.runs[run_indices].T
        sequence_indices, copy_indices = np.divmod(
            slots - self.first_of_run[run_indices], n_copies
        )
        columns = {
            "sequence_id": first_sequences + sequence_indices,
            "offset": offsets + copy_indices * lengths,
        }
        return pa.record_batch(columns).to_struct_array()


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the manifest of all documents packed into 1,024-token sequences."""
    docs = read_table(spark, data_dir, "documents")
    return with_checksums(pack_documents(docs, Vocabulary.load())).drop("ids")
