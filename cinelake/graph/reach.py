"""Approximate co-star reach per actor, computed by merging HyperLogLog (HLL) sketches.

Sketches propagate from actors to their co-stars (as in HyperANF, Boldi, Rosa and Vigna, 2011), so
a hub with millions of co-stars needs no more space than one with a thousand. Large casts are not
expanded into pairs: their members' sketches are merged and propagated as a single sketch.

Two-hop sketches are the largest, so their cardinality is estimated where they are merged. Actors
are partitioned into blocks, and each one-hop sketch is sent once to every block that needs it.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.operators.blocks import choose_block_count, runs_in_tasks
from cinelake.operators.crowds import HOT_KEY_THRESHOLD, Crowds
from cinelake.operators.joins import lookup
from cinelake.operators.keys import repartition_and_group
from cinelake.plans.basics.credits import get_cast_members
from cinelake.registry import query
from cinelake.sources.catalogue import DataFolder
from cinelake.sources.scratch import materialise, save

# 2^11 registers give a standard error of 2.3%. All neighbours of a hub inherit the error of its
# sketch, so it does not average out across actors and each sketch must be accurate.
REGISTER_BITS = 11

_LARGE_CAST = 16
# Actors with more titles than this are salted into parts, which may land in different blocks.
_TITLES_PER_PART = 128
_CREDITS_PER_BLOCK = 1_500_000
_READERS_PER_BATCH = 256


def estimate_reach(casts: DataFrame, register_bits: int = REGISTER_BITS) -> DataFrame:
    """Estimate the actors within one hop (``reach_1``) and two (``reach_2``), including self."""
    saved = save(casts)
    casts, n_blocks = saved.rows, choose_block_count(
        casts.sparkSession, saved.count, _CREDITS_PER_BLOCK
    )
    union_agg = F.hll_union_agg("circle").alias("circle")
    estimate = F.hll_sketch_estimate("circle")
    cast_sketch = F.hll_sketch_agg("nconst", register_bits).alias("circle")
    sketched = lookup(casts, casts.groupBy("tconst").agg(cast_sketch), "tconst")
    one_hop = materialise(
        sketched.groupBy("nconst").agg(union_agg, F.count("*").alias("n_titles"))
    )

    large_casts = Crowds.find(casts, "tconst", _LARGE_CAST)
    sketches = one_hop.select(_source_key("nconst"), "circle")
    if large_casts:
        by_title = (
            lookup(large_casts.inside(casts), one_hop, "nconst")
            .groupBy("tconst")
            .agg(union_agg)
        )
        sketches = sketches.union(by_title.select(_source_key("tconst"), "circle"))
    readers = _list_sources(
        lookup(casts, one_hop.drop("circle"), "nconst"), large_casts, n_blocks
    )
    requests = readers.select(F.explode("sources").alias("source"), "block")
    routes = requests.groupBy("source").agg(F.collect_set("block").alias("blocks"))
    routed = (
        sketches.join(routes, "source")
        .withColumn("block", F.explode("blocks"))
        .drop("blocks")
    )
    resolved = (
        readers.unionByName(routed, allowMissingColumns=True)
        .repartitionById(n_blocks, "block")
        .mapInArrow(
            _resolve_source_sketches,
            "nconst string, part bigint, circles array<binary>",
        )
    )
    union = F.reduce(
        F.slice("circles", 2, F.size("circles")), F.col("circles")[0], _union_sketches
    )
    is_unsalted = F.isnull("part")
    two_hop = (
        resolved.select("nconst", "part", union.alias("circle"))
        .select(
            "nconst",
            F.when(is_unsalted, estimate),
            F.when(~is_unsalted, F.col("circle")),
        )
        .toDF("nconst", "whole", "circle")
        .groupBy("nconst")
        .agg(F.max("whole").alias("whole"), union_agg)
        .select("nconst", F.coalesce("whole", estimate).alias("reach_2"))
    )
    reach = one_hop.select("nconst", estimate.alias("reach_1")).join(two_hop, "nconst")
    return reach.withColumn("reach_2", F.greatest("reach_1", "reach_2"))


def _union_sketches(left: Column, right: Column) -> Column:
    return F.hll_union(left, right)


def _source_key(id_column: str) -> Column:
    """Build a sketch's join key, prefixed so that person and title ids cannot collide."""
    return F.concat_ws("", F.lit(id_column[0]), id_column).alias("source")


def _list_sources(credits: DataFrame, large_casts: Crowds, n_blocks: int) -> DataFrame:
    """List the sketch keys (``sources``) that each reader needs, and assign it a ``block``.

    A reader is an actor or one salted ``part`` of an actor. Readers are partitioned by their
    most-credited co-star, excluding hot keys, to co-locate those that need the same sketches.
    """
    priority = F.when(F.col("n_titles") <= HOT_KEY_THRESHOLD, F.col("n_titles"))
    top_costar = F.max(F.shiftleft(priority, 32) + F.hash("nconst")).alias("lead")
    titles = repartition_and_group(large_casts.outside(credits), "tconst").agg(
        F.collect_list(F.struct("nconst", "n_titles")).alias("cast"),
        F.collect_list(_source_key("nconst")).alias("sources"),
        top_costar,
    )
    requests = titles.select("tconst", F.inline("cast"), "sources", "lead")
    if large_casts:
        cast_requests = large_casts.inside(credits).withColumn(
            "sources", F.array(_source_key("tconst"))
        )
        requests = requests.unionByName(cast_requests, allowMissingColumns=True)
    n_parts = F.ceil(F.col("n_titles") / _TITLES_PER_PART)
    salt = F.when(n_parts > 1, F.pmod(F.xxhash64("tconst"), n_parts)).alias("part")
    partition_key = F.coalesce(F.max("lead"), F.xxhash64("nconst", "part"))
    return repartition_and_group(
        requests.select("nconst", salt, "sources", "lead"), ["nconst", "part"]
    ).agg(
        F.pmod(F.hash(partition_key), F.lit(n_blocks)).alias("block"),
        F.array_distinct(F.flatten(F.collect_list("sources"))).alias("sources"),
    )


@runs_in_tasks
def _resolve_source_sketches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Replace each reader's ``sources`` with the matching sketches (``circles``) in its block.

    A join and aggregation in Spark would sort, and spill, one copy of each sketch per reader.
    """
    readers, source_keys, sketches = [], [], []
    for batch in batches:
        is_reader = batch["circle"].is_null()
        readers.append(batch.select(["nconst", "part", "sources"]).filter(is_reader))
        source_keys.append(batch["source"].filter(pc.invert(is_reader)))
        sketches.extend(batch["circle"].drop_null().to_numpy(zero_copy_only=False))
    if not sketches:
        return
    table = pa.Table.from_batches(readers)
    sketches = np.array(sketches, dtype=object)
    sources = table["sources"].combine_chunks()
    indices = pc.index_in(sources.flatten(), pa.chunked_array(source_keys)).to_numpy()
    offsets = sources.offsets.to_numpy()
    n_processed = 0
    for batch in (
        table.drop_columns("sources").combine_chunks().to_batches(_READERS_PER_BATCH)
    ):
        starts = offsets[n_processed : n_processed + len(batch) + 1]
        values = pa.array(sketches[indices[starts[0] : starts[-1]]], pa.binary())
        yield batch.append_column(
            "circles", pa.ListArray.from_arrays(starts - starts[0], values)
        )
        n_processed += len(batch)


@query
def approx_costar_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct people within one and two co-star hops of each actor."""
    return estimate_reach(get_cast_members(DataFolder(spark, data_dir).credits))
