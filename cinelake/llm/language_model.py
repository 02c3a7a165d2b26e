"""Score texts by their likelihood under a corpus language model, to separate prose from noise.

Every bit of every text is scored with the bit-level model in ``context_mixing``. Its hash tables
must fit in task memory, so collisions increase on a large corpus. To compensate, each word's
probability is interpolated with its exact count, taken from a table that grows with the corpus.

A unigram model with add-one smoothing provides a baseline. Both models tokenise a text into
ASCII-lowercased words followed by an end-of-text token. Words are identified by 64-bit hashes.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.llm.arrays import (
    Ragged,
    lower_ascii,
    token_hashes,
    token_spans,
    word_stream,
)
from cinelake.llm.context_mixing import (
    ContextLayout,
    Predictors,
    code_lengths,
    odds_from_counts,
)
from cinelake.llm.tables import assign_fold, read_table, sanitize_text
from cinelake.llm.tasks import Batches, map_batches, map_texts
from cinelake.operators.joins import lookup
from cinelake.sources.scratch import materialise, save

TABLE_BITS = 19
FREQUENT_WORDS = 1 << 20
COUNT_SHARE = 0.25

# Absolute discounting: subtracted from each word count to reserve mass for the bit-level model.
_DISCOUNT = 0.75

# Tasks emit counts in fixed-size pages, this many for the largest table. The fan-in limits how many
# partial counts of a page a single task merges.
_PARTITIONS_PER_TABLE = 32
_FAN_IN = 256
# Flush a task's 32-bit counters before they can overflow.
_MAX_BYTES_PER_COUNT = 1 << 31

# The model holds far more state per byte than other operators, so use smaller chunks to stay within
# the CPU cache.
_CHUNK_BYTES = 64 * 1024

_SCORES_SCHEMA = (
    "n_tokens long, n_bytes long, bits double, n_frequent long, log_counts double, "
    "rare_words array<long>, rare_bits array<float>"
)


@dataclass(frozen=True)
class _Blend:
    """Interpolation weights. A word's probability is ``spelled`` times its bit-level probability
    plus ``per_count`` times its discounted count. The sum over all words is at most one.
    """

    spelled: float
    per_count: float

    @classmethod
    def of(cls, count_share: float, n_tokens: int, n_distinct: int) -> "_Blend":
        if not 0 <= count_share <= 1:
            raise ValueError("count_share must be between 0 and 1")
        per_count = count_share / max(n_tokens, 1)
        return cls(1 - per_count * (n_tokens - _DISCOUNT * n_distinct), per_count)

    def bits_saved(self, model_bits: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Return the reduction in each word's code length from interpolating with its count."""
        with np.errstate(divide="ignore"):
            log_ratio = model_bits + np.log2(
                self.per_count * np.maximum(counts - _DISCOUNT, 0)
            )
        return np.maximum(log_ratio, 0) + np.log2(1 + np.exp2(-np.abs(log_ratio)))

    def bits_saved_column(self, model_bits: Column, count: Column) -> Column:
        """Return ``bits_saved`` as a column over joined counts, null where no bits are saved."""
        log_ratio = model_bits + F.log2(self.per_count * (count - _DISCOUNT))
        return F.greatest(log_ratio, F.lit(0.0)) + F.log2(
            1 + F.pow(2.0, -F.abs(log_ratio))
        )


@dataclass(frozen=True)
class LanguageModel:
    """A trained language model. ``word_counts`` grows with the corpus, so it stays distributed."""

    predictors: Broadcast
    word_counts: DataFrame
    n_tokens: int
    n_distinct: int

    @classmethod
    def learn(cls, docs: DataFrame, table_bits: int = TABLE_BITS) -> "LanguageModel":
        """Train on the full ``text`` of every row, including duplicates. Null is treated as empty.

        ``table_bits`` sets the size of the broadcast odds to ``44 << table_bits`` bytes, and each
        task needs five times that. With no training rows, every bit starts at probability 0.5.
        """
        texts = docs.select(sanitize_text().alias("text"))
        partial_counts = map_batches(texts, _count_words, "word long, n long")
        vocab = save(
            partial_counts.groupBy("word").agg(F.sum("n").alias("n")),
            n_tokens=F.sum("n"),
        )
        trained_predictors = _train_predictors(texts, ContextLayout(table_bits))
        predictors = docs.sparkSession.sparkContext.broadcast(trained_predictors)
        return cls(predictors, vocab.rows, vocab.metrics["n_tokens"] or 0, vocab.count)

    def score(
        self,
        docs: DataFrame,
        frequent_words: int = FREQUENT_WORDS,
        count_share: float = COUNT_SHARE,
    ) -> DataFrame:
        """Score the full ``text`` of each document, returning one row per input row.

        ``score`` and ``base_score`` are log10 probabilities under the context-mixing and unigram
        models. ``bits_per_byte`` normalises the former by text length. ``n_tokens`` counts the
        words plus the end-of-text token, and ``n_known`` counts the tokens seen in training. A null
        or blank text has only the end-of-text token. Null and duplicate ids are preserved; other
        columns are ignored.

        Counts for at most ``frequent_words`` common words are broadcast and the rest are joined, so
        this setting affects the query plan but not the result. ``count_share`` is the interpolation
        weight of the word counts in ``score``; 0 uses only the context-mixing model.
        """
        blend = _Blend.of(count_share, self.n_tokens, self.n_distinct)
        frequent_counts = docs.sparkSession.sparkContext.broadcast(
            self._commonest_words(frequent_words)
        )
        predictors = self.predictors

        def score_batch(texts: pa.Array) -> Iterator[pa.Array]:
            for stream in _iter_word_streams(texts):
                yield _score_stream(
                    stream, predictors.value, blend, *frequent_counts.value
                )

        row_id = F.monotonically_increasing_id().alias("row")
        scores = docs.select(
            "doc_id", row_id, map_texts(score_batch, "text", _SCORES_SCHEMA).alias("s")
        )
        scored_docs = materialise(scores.select("doc_id", "row", "s.*"))
        exploded_rare = F.inline(F.arrays_zip("rare_words", "rare_bits")).alias(
            "word", "bits"
        )
        rare_counts = lookup(
            scored_docs.select("row", exploded_rare), self.word_counts, "word"
        )
        rare_totals = rare_counts.groupBy("row").agg(
            F.count("*").alias("n_rare"),
            F.sum(F.log10(F.col("n") + 1)).alias("log_rare"),
            F.sum(blend.bits_saved_column(F.col("bits"), F.col("n"))).alias(
                "bits_saved"
            ),
        )
        bits = F.col("bits") - F.coalesce("bits_saved", F.lit(0.0))
        log_counts = F.col("log_counts") + F.coalesce("log_rare", F.lit(0.0))
        log_total = np.log10(self.n_tokens + self.n_distinct + 1)
        return scored_docs.join(rare_totals, "row", "left").select(
            "doc_id",
            "n_tokens",
            (F.col("n_frequent") + F.coalesce("n_rare", F.lit(0))).alias("n_known"),
            (log_counts - F.col("n_tokens") * log_total).alias("base_score"),
            (bits * -np.log10(2)).alias("score"),
            (bits / F.col("n_bytes")).alias("bits_per_byte"),
        )

    def _commonest_words(self, limit: int) -> list[np.ndarray]:
        """Return the sorted hashes and the counts of up to ``limit`` most frequent words."""
        # Log-scale histogram with four buckets per doubling, so at most 256 rows are collected.
        histogram = self.word_counts.groupBy(F.floor(4 * F.log2("n"))).agg(
            F.min("n"), F.count("*")
        )
        min_count, n_words = self.n_tokens + 1, 0
        for _, bucket_min, bucket_size in sorted(histogram.collect(), reverse=True):
            n_words += bucket_size
            if n_words <= limit:
                min_count = bucket_min
        top_words = (
            self.word_counts.where(F.col("n") >= min_count).toArrow().sort_by("word")
        )
        return [column.to_numpy() for column in top_words.columns]


def _iter_word_streams(texts: pa.Array) -> Iterator[Ragged]:
    chunks = Ragged.of_strings(texts).chunks(_CHUNK_BYTES)
    return (word_stream(lower_ascii(chunk)) for chunk in chunks)


def _count_words(batches: Batches) -> Batches:
    for batch in batches:
        hashes = np.concatenate(
            [
                token_hashes(stream).values
                for stream in _iter_word_streams(batch["text"])
            ]
        )
        words, counts = np.unique(hashes.view(np.int64), return_counts=True)
        yield pa.record_batch({"word": words, "n": counts})


def _score_stream(
    stream: Ragged,
    predictors: Predictors,
    blend: _Blend,
    words: np.ndarray,
    counts: np.ndarray,
) -> pa.Array:
    tokens = token_hashes(stream)
    tokens = tokens.holding(tokens.values.view(np.int64))
    unique_tokens, inverse = np.unique(tokens.values, return_inverse=True)
    train_counts = np.zeros(len(unique_tokens), np.int64)
    if len(words):
        positions = np.searchsorted(words, unique_tokens) % len(words)
        train_counts = counts[positions] * (words[positions] == unique_tokens)
    is_rare = train_counts[inverse] == 0
    rare_tokens = tokens.where(is_rare)
    mixed_bits = code_lengths(stream, predictors, starts=token_spans(stream)[0])
    model_bits = (mixed_bits - np.log2(blend.spelled)).astype(np.float32)
    columns = {
        "n_tokens": tokens.lengths,
        "n_bytes": stream.lengths,
        "bits": tokens.holding(
            model_bits - blend.bits_saved(model_bits, train_counts[inverse])
        ).sums(),
        "n_frequent": tokens.lengths - rare_tokens.lengths,
        "log_counts": tokens.holding(np.log10(train_counts + 1)[inverse]).sums(),
        "rare_words": rare_tokens.to_lists(),
        "rare_bits": rare_tokens.holding(model_bits[is_rare]).to_lists(),
    }
    return pa.record_batch(columns).to_struct_array()


def _train_predictors(texts: DataFrame, layout: ContextLayout) -> Predictors:
    """Count contexts per partition, tree-aggregate the counts by page, and collect the odds."""
    n_cells = 16 * int(layout.first_slots[-1])
    page_size = (16 << layout.table_bits) // _PARTITIONS_PER_TABLE

    def pack_pages(counts: np.ndarray) -> pa.RecordBatch:
        pages = list(map(_pack_counts, counts.reshape(-1, page_size)))
        return pa.record_batch({"page": range(len(pages)), "counts": pages})

    def count_contexts(batches: Batches) -> Batches:
        counts, n_bytes = np.zeros(n_cells, np.uint32), 0
        for stream in (
            stream for batch in batches for stream in _iter_word_streams(batch["text"])
        ):
            layout.count(stream, counts)
            n_bytes += len(stream.values)
            if n_bytes >= _MAX_BYTES_PER_COUNT:
                yield pack_pages(counts)
                counts[:], n_bytes = 0, 0
        if n_bytes:
            yield pack_pages(counts)

    def sum_counts(partials: pa.Table) -> np.ndarray:
        return sum(
            _unpack_counts(packed.as_py(), page_size) for packed in partials["counts"]
        )

    def merge_partials(partials: pa.Table) -> pa.Table:
        group_key = partials.select(["page", "sender"]).slice(0, 1)
        return group_key.append_column(
            "counts", pa.array([_pack_counts(sum_counts(partials))])
        )

    def compute_odds(partials: pa.Table) -> pa.Table:
        odds = odds_from_counts(sum_counts(partials)).tobytes()
        return pa.table({"page": partials["page"][:1], "odds": [odds]})

    partial_counts = map_batches(texts, count_contexts, "page long, counts binary")
    saved = save(
        partial_counts.withColumn("sender", F.spark_partition_id()),
        last_sender=F.max("sender"),
    )
    pages, max_sender_id = saved.rows, saved.metrics["last_sender"] or 0
    while max_sender_id >= _FAN_IN:
        pages = pages.withColumn("sender", F.expr(f"sender div {_FAN_IN}"))
        groups = pages.groupBy("page", "sender")
        pages = groups.applyInArrow(
            merge_partials, "page long, sender long, counts binary"
        )
        max_sender_id //= _FAN_IN
    odds = np.zeros(n_cells, np.int8)
    for row in (
        pages.groupBy("page")
        .applyInArrow(compute_odds, "page long, odds binary")
        .collect()
    ):
        odds.reshape(-1, page_size)[row.page] = np.frombuffer(row.odds, np.int8)
    saved.release()
    return Predictors(layout, odds)


def _pack_counts(counts: np.ndarray) -> bytes:
    """Serialise counts as a one-byte integer width followed by zstd-compressed byte planes."""
    downcast = counts.astype(np.min_scalar_type(counts.max()))
    planes = downcast.view(np.uint8).reshape(len(counts), -1).T.tobytes()
    return bytes([downcast.itemsize]) + pa.compress(planes, "zstd", asbytes=True)


def _unpack_counts(packed: bytes, n_cells: int) -> np.ndarray:
    width = packed[0]
    planes = np.frombuffer(pa.decompress(packed[1:], n_cells * width, "zstd"), np.uint8)
    return planes.reshape(width, -1).T.copy().view(f"u{width}").ravel().astype(np.int64)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on six of seven folds and score all documents; ``held_out`` flags the other fold."""
    docs = read_table(spark, data_dir, "documents")
    held_out = assign_fold("doc_id", 7).eqNullSafe(2)
    model = LanguageModel.learn(docs.where(~held_out))
    return model.score(docs).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "bits_per_byte",
    )
