"""A fastText-style text classifier using averaged subword embeddings (Joulin et al., 2017).

Features are word unigrams, word bigrams and character 3- to 5-grams, each hashed to a row of an
embedding table. The mean of those rows is passed through a linear layer and a softmax. Training
uses stochastic gradient descent on a bounded sample; scoring is distributed.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinelake.llm import arrays
from cinelake.llm.arrays import CHUNK_BYTES, END, GOLDEN_RATIO_64, SPACE, Ragged
from cinelake.llm.tables import assign_fold, read_table, sanitize_text
from cinelake.llm.tasks import map_texts, release_unused_memory
from cinelake.operators.joins import lookup

MIN_QUALITY = 0.3

_SHORTEST_GRAM, _LONGEST_GRAM = 3, 5
_GRAM_MULTIPLIER = np.uint32(GOLDEN_RATIO_64 >> np.uint64(32))

# A training example: (distinct hash buckets, relative frequency of each bucket, label).
_Example = tuple[np.ndarray, np.ndarray, int]


@dataclass(frozen=True)
class TrainingConfig:
    """Model hyperparameters and training sample limits.

    The sample takes labelled rows in hash order, without truncating texts, up to ``max_rows`` rows
    and ``max_bytes`` of text in total. The learning rate decays linearly to 0 over ``n_steps``
    examples, regardless of how many epochs that takes.
    """

    bucket_bits: int = 18
    dimensions: int = 8
    n_steps: int = 40_000
    learning_rate: float = 0.5
    max_rows: int = 8_000
    max_bytes: int = 24 * 1024 * 1024
    seed: int = 0


@dataclass(frozen=True)
class SubwordClassifier:
    """Softmax classifier with ``embeddings[bucket]``, ``weights[dimension, label]`` and ``bias``."""

    embeddings: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        label_col: str = "quality",
        how: TrainingConfig = TrainingConfig(),
    ) -> "SubwordClassifier":
        """Train a model to predict the 0/1 ``label_col`` from ``text`` alone, joined on ``doc_id``.

        Null ids, other label values and labels without a document are skipped. Duplicate examples
        count once, and a text with both labels counts once per label. With no training examples,
        every score is 0.5.
        """
        sample = draw_sample(
            docs, labels.select("doc_id", F.col(label_col).alias("label")), how
        )
        model = _descend(_iter_shuffled_epochs(sample, how), how)
        del sample
        release_unused_memory()
        return model

    def score(self, text: str | Column = "text") -> Column:
        """Return the probability of label 1 for each full text. Null is scored as empty text."""
        bucket_bits = len(self.embeddings).bit_length() - 1
        # The model is linear up to the softmax, so each bucket's logit can be precomputed.
        bucket_logits = self.embeddings @ (self.weights[:, 1] - self.weights[:, 0])
        bias = float(self.bias[1] - self.bias[0])

        def score_batch(texts: pa.Array) -> Iterator[pa.Array]:
            for chunk in Ragged.of_strings(texts).chunks():
                logit_sum = n_features = 0
                for buckets in text_features(chunk, bucket_bits):
                    logit_sum += buckets.holding(
                        bucket_logits.take(buckets.values)
                    ).sums(np.float64)
                    n_features += buckets.lengths
                yield pa.array((1 + np.tanh((logit_sum / n_features + bias) / 2)) / 2)

        return map_texts(score_batch, text, "double")


def drop_low_quality(
    docs: DataFrame, model: SubwordClassifier, min_score: float = MIN_QUALITY
) -> DataFrame:
    """Score each row's ``text`` independently and keep rows at or above ``min_score`` unchanged."""
    return docs.where(model.score() >= min_score)


def text_features(texts: Ragged, bucket_bits: int) -> Iterator[Ragged]:
    """Yield the hash buckets of each text's features, one feature type at a time."""
    stream = arrays.word_stream(texts)
    words = arrays.token_hashes(stream)
    # The last token is an end marker, so after the roll every text's first word follows one.
    previous = np.roll(words.values, 1)
    # All bigrams of a repeated word map to the same feature, regardless of the word.
    bigrams = arrays.mix64(
        np.where(
            previous == words.values,
            GOLDEN_RATIO_64,
            previous * GOLDEN_RATIO_64 + words.values,
        )
    )
    for hashes in (words.values, bigrams):
        yield words.holding((hashes >> np.uint64(64 - bucket_bits)).astype(np.uint32))

    code_points = np.frombuffer(
        stream.values.tobytes().decode().encode("utf-32-le"), "<u4"
    )
    characters = Ragged(
        code_points, np.concatenate([[0], np.flatnonzero(code_points == END) + 1])
    )
    # N-grams are indexed by end position. Space padding keeps them from spanning two texts.
    pad_width = _LONGEST_GRAM - 1
    padded = characters.ending_with(*[SPACE] * pad_width)
    shifted = np.concatenate([padded.values[-pad_width:], padded.values])
    hashes = np.zeros(len(padded.values), np.uint32)
    for lag in range(_LONGEST_GRAM):
        hashes ^= shifted[pad_width - lag : len(shifted) - lag]
        hashes *= _GRAM_MULTIPLIER
        if lag + 1 >= _SHORTEST_GRAM:
            yield padded.holding(hashes >> np.uint32(32 - bucket_bits))


def draw_sample(docs: DataFrame, labels: DataFrame, how: TrainingConfig) -> pa.Table:
    """Collect a sample of ``text`` and ``label``. Only ids and sizes are shuffled to select it."""
    join_keys = ["doc_id", "text_hash"]
    texts = docs.select("doc_id", sanitize_text().alias("text"))
    texts = texts.withColumn("text_hash", F.xxhash64("text"))
    sizes = texts.select(*join_keys, F.octet_length("text").alias("n_bytes"))
    valid_labels = labels.where(
        F.col("label").isin(0, 1) & F.col("doc_id").isNotNull()
    ).distinct()
    labelled = lookup(
        sizes.where(F.col("n_bytes") <= how.max_bytes), valid_labels, "doc_id"
    ).distinct()

    sort_keys = [F.xxhash64(*join_keys, "label", F.lit(how.seed)), *join_keys, "label"]
    candidates = labelled.orderBy(*sort_keys).limit(how.max_rows)
    candidates = candidates.withColumn(
        "so_far", F.sum("n_bytes").over(Window.orderBy(*sort_keys))
    )
    selected = F.broadcast(candidates.where(F.col("so_far") <= how.max_bytes))
    sample = (
        texts.join(selected, join_keys)
        .select(*join_keys, "label", "text")
        .distinct()
        .toArrow()
    )
    return sample.sort_by([(column, "ascending") for column in (*join_keys, "label")])


def _iter_shuffled_epochs(sample: pa.Table, how: TrainingConfig) -> Iterator[_Example]:
    """Yield training examples indefinitely, reshuffling the sample for each epoch.

    Features are computed lazily because they use several times as much memory as the text.
    """
    rng = np.random.default_rng(how.seed)
    texts = Ragged.of_strings(sample["text"].combine_chunks())
    labels = sample["label"].to_numpy()
    while len(texts):
        order = rng.permutation(len(texts))
        for batch_indices in np.array_split(
            order, min(len(texts.values) // CHUNK_BYTES + 1, len(texts))
        ):
            features = text_features(texts.take(batch_indices), how.bucket_bits)
            for label, *feature_groups in zip(labels[batch_indices], *features):
                buckets, counts = np.unique(
                    np.concatenate(feature_groups), return_counts=True
                )
                yield buckets, (counts / counts.sum()).astype(np.float32), label


def _descend(examples: Iterator[_Example], how: TrainingConfig) -> SubwordClassifier:
    rng = np.random.default_rng(how.seed)
    embeddings = np.zeros((1 << how.bucket_bits, how.dimensions), np.float32)
    weights = rng.normal(0, how.dimensions**-0.5, (how.dimensions, 2)).astype(
        np.float32
    )
    bias = np.zeros(2, np.float32)
    for step, (buckets, frequencies, label) in zip(range(how.n_steps), examples):
        vectors = embeddings.take(buckets, axis=0)
        mean_embedding = frequencies @ vectors
        logits = mean_embedding @ weights + bias
        error = np.exp(logits - np.logaddexp(*logits))
        error[label] -= 1
        error *= how.learning_rate * (1 - step / how.n_steps)
        # L2-normalise the frequencies, or a long text's many small values would give tiny updates.
        embeddings[buckets] = vectors - np.outer(
            frequencies / np.linalg.norm(frequencies), weights @ error
        )
        weights -= np.outer(mean_embedding, error)
        bias -= error
    return SubwordClassifier(embeddings, weights, bias)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents for quality, excluding the 20% ``held_out`` split from training."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    is_held_out = assign_fold("doc_id", 5).eqNullSafe(0)
    model = SubwordClassifier.fit(docs, labels.where(~is_held_out))
    scored = docs.select(
        "doc_id", is_held_out.alias("held_out"), model.score().alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= MIN_QUALITY).cast("int"))
