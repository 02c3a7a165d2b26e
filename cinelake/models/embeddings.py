"""Low-dimensional actor embeddings that place collaborators close together.

Each actor's vector is initialised from a hash of their id. Each iteration then averages actor
vectors into title vectors and title vectors back into actor vectors, until each community has a
distinct direction (the Cleora method, Rychalska et al., 2021). The cost scales with the number of
credits; actor pairs are never enumerated.

Titles are partitioned into blocks, and their vectors stay local to the block. An actor's vector is
shuffled once to each block they appear in, which returns one partial sum. Only large casts use
row-level joins.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.operators.blocks import choose_block_count, runs_in_tasks
from cinelake.operators.crowds import HOT_KEY_THRESHOLD, Crowds
from cinelake.operators.joins import lookup
from cinelake.operators.keys import repartition_and_group
from cinelake.plans.basics.credits import get_cast_members
from cinelake.registry import query
from cinelake.sources.catalogue import DataFolder
from cinelake.sources.scratch import materialise, save

N_DIMENSIONS = 24
N_ITERATIONS = 5

_CREDITS_PER_BLOCK = 2_000_000
_SUMS_PER_BATCH = 50_000
_SUMS_SCHEMA = "nconst string, block int, total array<float>, rest array<float>"


def embed_actors(
    casts: DataFrame,
    n_dimensions: int = N_DIMENSIONS,
    n_iterations: int = N_ITERATIONS,
    large_cast: int = HOT_KEY_THRESHOLD,
) -> DataFrame:
    """Return ``nconst`` and a unit-length ``embedding``, so dot product is cosine similarity."""
    dim_cols = [f"x{index}" for index in range(n_dimensions)]
    embedding = F.array(*dim_cols).alias("embedding")
    saved_casts = save(casts)
    actors = saved_casts.rows.groupBy("nconst").agg(F.count("*").alias("n_titles"))
    credits = lookup(saved_casts.rows, actors, "nconst")
    n_blocks = choose_block_count(
        casts.sparkSession, saved_casts.count, _CREDITS_PER_BLOCK
    )
    hot_keys = Crowds.find(saved_casts.rows, "tconst", large_cast)
    hot_credits = materialise(hot_keys.inside(credits)) if hot_keys else None
    titles = _assign_title_blocks(hot_keys.outside(credits), n_blocks)

    vectors = _init_hashed_vectors(actors, dim_cols)
    block_actors = titles.select("block", F.inline("cast")).distinct()
    block_vectors = _init_hashed_vectors(block_actors, dim_cols).select(
        F.col("block").alias("to"), "nconst", embedding
    )
    sum_exprs = [
        F.expr(
            f"sum(double(total[{index}]) + zeroifnull(double(rest[{index}]))) AS {dim}"
        )
        for index, dim in enumerate(dim_cols)
    ]
    for _ in range(n_iterations):
        sums = (
            titles.groupBy("block")
            .cogroup(block_vectors.groupBy("to"))
            .applyInArrow(_sum_title_vectors, _SUMS_SCHEMA)
        )
        if hot_keys:
            hot_title_vectors = _large_cast_title_vectors(
                hot_credits, vectors, dim_cols
            )
            sums = sums.unionByName(hot_title_vectors, allowMissingColumns=True)
        by_actor = sums.repartition(n_blocks, "nconst").groupBy("nconst")
        vectors = _l2_normalise(
            by_actor.agg(F.collect_list("block").alias("blocks"), *sum_exprs), dim_cols
        )
        if hot_keys:
            vectors = materialise(vectors)
        replicated = vectors.select(
            F.explode("blocks").alias("to"), "nconst", embedding
        )
        block_vectors = replicated.repartitionById(n_blocks, "to")
    return vectors.select("nconst", embedding)


def _assign_title_blocks(credits: DataFrame, n_blocks: int) -> DataFrame:
    """Collect each title's ``cast`` and assign it the ``block`` of its most-credited member.

    Actors above the hot key threshold are ignored when choosing the block. This co-locates
    frequent collaborators, so each appears in few blocks.
    """
    actor_priority = F.when(
        F.col("n_titles") <= HOT_KEY_THRESHOLD, F.struct("n_titles", "nconst")
    )
    partition_key = F.coalesce(F.max(actor_priority)["nconst"], "tconst")
    titles = repartition_and_group(credits, "tconst").agg(
        F.pmod(F.hash(partition_key), F.lit(n_blocks)).alias("block"),
        F.collect_list(F.struct("nconst", "n_titles")).alias("cast"),
    )
    return materialise(titles.drop("tconst")).repartitionById(n_blocks, "block")


@runs_in_tasks
def _sum_title_vectors(titles: pa.Table, actors: pa.Table) -> pa.Table:
    """Sum the vectors of each actor's titles within one block.

    Each sum is split into a float ``total`` and its rounding residual ``rest``, usually null.
    """
    casts = titles["cast"].combine_chunks()
    members = casts.flatten()
    title_idx = casts.value_parent_indices().to_numpy()
    actor_idx = (
        pc.index_in(members.field("nconst"), actors["nconst"])
        .to_numpy()
        .astype(np.intp)
    )
    # Down-weight prolific actors: they carry little signal and would pull all communities together.
    weights = 1 / np.sqrt(members.field("n_titles").to_numpy())
    vectors = pc.list_flatten(actors["embedding"]).to_numpy().reshape(len(actors), -1)
    means = np.empty((vectors.shape[1], len(titles)))
    for mean, dim_values in zip(means, vectors.T):
        mean[:] = np.bincount(title_idx, dim_values.copy()[actor_idx] * weights)
    norms = np.maximum(np.sqrt(sum(mean * mean for mean in means)), 1e-300)
    total = np.empty_like(vectors)
    residual = np.empty_like(vectors)
    for index, mean in enumerate(means):
        exact_sum = np.bincount(actor_idx, (mean / norms).astype(np.float32)[title_idx])
        total[:, index] = exact_sum
        residual[:, index] = exact_sum - total[:, index]
    offsets = pa.array(np.arange(0, total.size + 1, total.shape[1], dtype=np.int32))
    sums = {
        "nconst": actors["nconst"].combine_chunks(),
        "block": actors["to"].combine_chunks(),
        "total": pa.ListArray.from_arrays(offsets, total.ravel()),
        "rest": pa.ListArray.from_arrays(
            offsets, residual.ravel(), mask=pa.array(~residual.any(axis=1))
        ),
    }
    return pa.Table.from_batches(pa.table(sums).to_batches(_SUMS_PER_BATCH))


def _large_cast_title_vectors(
    credits: DataFrame, vectors: DataFrame, dim_cols: list[str]
) -> DataFrame:
    """Return the title vector as ``total`` for each credit on a title not assigned to a block."""
    sum_exprs = [
        F.expr(f"sum({dim} * (1 / sqrt(n_titles))) AS {dim}") for dim in dim_cols
    ]
    members = lookup(credits, vectors.select("nconst", *dim_cols), "nconst")
    titles = _l2_normalise(members.groupBy("tconst").agg(*sum_exprs), dim_cols)
    return lookup(credits, titles, "tconst").select(
        "nconst", F.array(*dim_cols).alias("total")
    )


def _init_hashed_vectors(actors: DataFrame, dim_cols: list[str]) -> DataFrame:
    initial_values = [
        (F.xxhash64("nconst", F.lit(dim)) / 2.0**63).alias(dim) for dim in dim_cols
    ]
    return _l2_normalise(actors.select("*", *initial_values), dim_cols)


def _l2_normalise(vectors: DataFrame, dim_cols: list[str]) -> DataFrame:
    sum_of_squares = " + ".join(f"{dim} * {dim}" for dim in dim_cols)
    with_norm = vectors.withColumn(
        "length", F.expr(f"greatest(sqrt({sum_of_squares}), 1e-300d)")
    )
    other_cols = [name for name in vectors.columns if name not in dim_cols]
    return with_norm.selectExpr(
        *other_cols, *[f"float({dim} / length) AS {dim}" for dim in dim_cols]
    )


@query
def actor_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an embedding for each actor, for similarity search and as input to other models."""
    return embed_actors(get_cast_members(DataFolder(spark, data_dir).credits))
