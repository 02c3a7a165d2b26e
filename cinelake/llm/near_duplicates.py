"""Near-duplicate document detection using bottom-k MinHash sketches.

1. Each document's word shingles are hashed with a single hash function, and the k smallest values
   form its sketch. Documents with identical shingle sets are linked and deduplicated up front.
2. Prefix filtering: similar sketches differ in few values, so they must share one of their *rarest*
   values. Indexing only those keeps boilerplate out of the posting lists without losing any pair.
3. Posting lists with the same pivot (most typical member) form a candidate *pool*. Within a pool, a
   pair's union sketch estimates its Jaccard similarity, and pairs that may reach the threshold are
   verified exactly. Already connected pairs are skipped, and only a spanning set of links is kept.
4. Large pools are split into blocks, with a few anchors replicated to each. Members that an anchor
   links across blocks are resolved; only the remaining members are compared with every block.
5. Pools with many unresolved members, typically pages sharing a template, are regrouped first by
   rerunning steps 2 to 4 with full shingle sets as the sketches. Full sets need no margin for
   sampling error, so fewer of their values are indexed and the template's values are excluded.

The cost is therefore linear for large groups of near duplicates, or of pages with over 20% unique
text. It is quadratic, spread over many tasks, only for large groups of documents that have less
unique text than that but still fall below the similarity threshold with each other.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.graph.components import label_components
from cinelake.llm import arrays
from cinelake.llm.arrays import Ragged
from cinelake.llm.tables import read_table, sanitize_text
from cinelake.llm.tasks import map_texts
from cinelake.operators.joins import lookup, lookup_summary
from cinelake.operators.ranking import first_per_group, top_k_per_group
from cinelake.sources.scratch import materialise, save

_SKETCH_SCHEMA = "n_shingles long, fingerprint binary, sketch array<long>"
_N_ANCHORS = 4
# Above this many blocks of unresolved members, regrouping a pool shuffles less than tiling it.
_MAX_PROBE_BLOCKS = 4
# Fixed weight added to each document's shingle count, which also bounds the documents per block.
_DOCUMENT_WEIGHT = 256


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for linking documents whose shingle Jaccard similarity is at least ``percent``.

    A sketch has ``sketch_size`` values, and the sketch filter's false negative probability is at
    most ``miss_probability``. ``block_shingles`` sets the size of a task's unit of work and does
    not affect the result.
    """

    shingle_words: int = 5
    percent: int = 80
    sketch_size: int = 96
    miss_probability: float = 1e-8
    block_shingles: int = 200_000

    @cached_property
    def max_misses(self) -> int:
        """Maximum number of values in a linked pair's union sketch that may be unshared."""
        k = self.sketch_size
        threshold = self.percent / 100
        tail_probability = 0.0
        for misses in range(k, 0, -1):
            tail_probability += (
                comb(k, misses) * (1 - threshold) ** misses * threshold ** (k - misses)
            )
            if tail_probability > self.miss_probability:
                return misses
        return 0

    def shingle_sets(self, texts: Ragged) -> Ragged:
        word_hashes = arrays.word_hashes(arrays.word_stream(arrays.lower_ascii(texts)))
        return arrays.sorted_sets(
            arrays.shingle_hashes(word_hashes, self.shingle_words)
        )


def find_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    ``component_id`` is the smallest id in the connected component, and that document is kept.
    Texts are split on ASCII whitespace with A-Z lowercased, and shingles are compared by 64-bit
    hash. Texts are never truncated, and a text shorter than a shingle becomes a single shingle.
    Rows with null or blank text, or a null id, are never linked and always kept. Rows sharing an id
    are treated as one document with the links of all their texts. Other columns are ignored, and
    empty input returns an empty result.
    """
    texts = docs.select("doc_id", sanitize_text().alias("text"))
    texts = texts.withColumn("text_hash", F.xxhash64("text"))
    sketches = texts.withColumn(
        "s", _sketch_text_column(similarity, similarity.sketch_size)
    )
    sketches = materialise(sketches.select("doc_id", "text_hash", "s.*"))

    linkable = sketches.where((F.col("n_shingles") > 0) & F.col("doc_id").isNotNull())
    representatives = first_per_group(linkable, "fingerprint", ["doc_id", "text_hash"])
    representatives = save(
        representatives.withColumn("row", F.monotonically_increasing_id())
    )
    root_ids = representatives.rows.select("fingerprint", F.col("doc_id").alias("root"))
    exact_links = lookup(
        linkable.select("fingerprint", "doc_id"), root_ids, "fingerprint"
    )
    pools = _candidate_pools_by_sketch(representatives.rows, similarity)
    near_links = _link_pools(
        pools, _lookup_member_texts(pools, representatives.rows, texts), similarity
    )
    links = exact_links.select("root", "doc_id").unionByName(near_links).toDF("a", "b")

    components = materialise(label_components(links))
    representatives.release()
    min_ids = components.groupBy("group").agg(F.min("node").alias("smallest"))
    doc_components = lookup(components, min_ids, "group").select(
        F.col("node").alias("doc_id"), "smallest"
    )
    component_id = F.coalesce("smallest", "doc_id")
    return lookup(sketches, doc_components, "doc_id", "left").select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one row per ``find_near_duplicates`` component, with all the columns of ``docs``.

    If several rows share the kept id, the row whose text sorts first is retained.
    """
    dedup_results = find_near_duplicates(docs, similarity).where(
        F.col("doc_id").isNotNull()
    )
    id_counts = dedup_results.groupBy("doc_id", "kept").count()
    duplicate_ids = id_counts.where(~F.col("kept") | (F.col("count") > 1)).drop("count")
    rows = docs.select("doc_id", F.struct("*").alias("row"))
    flagged = lookup_summary(rows, duplicate_ids, "doc_id", "left")
    deduplicated = first_per_group(flagged.where("kept"), "doc_id", ["row.text"])
    return (
        flagged.where(F.col("kept").isNull()).unionByName(deduplicated).select("row.*")
    )


def _sketch_text_column(
    similarity: SimilarityConfig, sketch_size: int | None
) -> Column:
    """Sketch the ``text`` column, keeping the full shingle set if ``sketch_size`` is None."""

    def sketch_batch(texts: pa.Array) -> Iterator[pa.Array]:
        for shingle_sets in map(
            similarity.shingle_sets, Ragged.of_strings(texts).chunks()
        ):
            yield _build_sketches(shingle_sets, sketch_size or len(shingle_sets.values))

    return map_texts(sketch_batch, "text", _SKETCH_SCHEMA)


def _build_sketches(shingle_sets: Ragged, sketch_size: int) -> pa.Array:
    hash_sums = [
        shingle_sets.sums(),
        shingle_sets.holding(arrays.mix64(shingle_sets.values)).sums(),
    ]
    fingerprints = Ragged(
        np.stack(hash_sums, axis=1).ravel(), 2 * np.arange(len(shingle_sets) + 1)
    )
    columns = {
        "n_shingles": shingle_sets.lengths,
        "fingerprint": fingerprints.to_binary(),
        "sketch": shingle_sets.holding(shingle_sets.values.view(np.int64))
        .heads(sketch_size)
        .to_lists(),
    }
    return pa.record_batch(columns).to_struct_array()


def _candidate_pools_by_sketch(
    representatives: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Build candidate pools so that every pair passing the sketch filter shares a pool."""
    n_values = F.least("n_shingles", F.lit(similarity.sketch_size))
    # Linked sets differ in at most this many shingles, which is the tighter bound for short texts.
    max_different = F.floor(
        F.col("n_shingles") * (100 - similarity.percent) / similarity.percent
    )
    return _build_candidate_pools(
        representatives, n_values, F.least(max_different, F.lit(similarity.max_misses))
    )


def _candidate_pools_by_full_set(
    member_texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Build candidate pools from full shingle sets so that every linked pair shares a pool."""
    shingle_sets = member_texts.select(
        "row", _sketch_text_column(similarity, None).alias("s")
    )
    shingle_sets = save(shingle_sets.select("row", "s.n_shingles", "s.sketch"))
    size = F.col("n_shingles")
    pools = _build_candidate_pools(
        shingle_sets.rows, size, F.floor(size * (100 - similarity.percent) / 100)
    )
    shingle_sets.release()
    return pools


def _build_candidate_pools(
    sketches: DataFrame, n_values: Column, max_missing: Column
) -> DataFrame:
    """Return pool memberships (``pool``, ``row``, ``weight``) using prefix filtering, assuming a
    linked document lacks at most ``max_missing`` of a sketch's ``n_values``."""
    postings = sketches.select("row", "n_shingles", F.explode("sketch").alias("value"))
    frequencies = postings.groupBy("value").count().where(F.col("count") > 1)
    shared_values = (
        lookup(postings, frequencies, "value")
        .groupBy("row", "n_shingles")
        .agg(
            F.sort_array(F.collect_list(F.struct("count", "value"))).alias("shared"),
            F.sum(1 / F.col("count")).alias("rarity"),
        )
    )
    n_unique = n_values - F.size("shared")
    prefix_length = max_missing + 1 - n_unique
    prefix_postings = materialise(
        shared_values.where(prefix_length > 0).select(
            "row",
            (F.col("n_shingles") + _DOCUMENT_WEIGHT).alias("weight"),
            ((n_unique + F.col("rarity")) / n_values).alias("novelty"),
            F.explode(F.slice("shared.value", 1, prefix_length.cast("int"))).alias(
                "value"
            ),
        )
    )
    pivots = prefix_postings.groupBy("value").agg(
        F.min(F.struct("novelty", "row"))["row"].alias("pool"), F.count("*").alias("n")
    )
    members = lookup(prefix_postings, pivots.where(F.col("n") > 1), "value")
    return materialise(members.select("pool", "row", "weight").distinct())


def _lookup_member_texts(
    members: DataFrame, representatives: DataFrame, texts: DataFrame
) -> DataFrame:
    """Look up the ``doc_id`` and ``text`` of each ``row`` that belongs to a pool."""
    member_docs = representatives.join(members.select("row").distinct(), "row")
    join_keys = ["doc_id", "text_hash"]
    matched = lookup_summary(texts, member_docs.select(*join_keys, "row"), join_keys)
    return materialise(first_per_group(matched, "row", ["doc_id"]).drop("text_hash"))


def _link_pools(
    members: DataFrame,
    member_texts: DataFrame,
    similarity: SimilarityConfig,
    regroup: bool = True,
) -> DataFrame:
    """Return links (``root``, ``doc_id``) connecting all similar documents within each pool."""

    def link_tiles(tiles: DataFrame) -> DataFrame:
        def link_tile(tile: pa.Table) -> pa.Table:
            return _link_tile(tile, similarity)

        grouped_tiles = lookup(tiles, member_texts, "row").groupBy(
            "pool", "probe_block", "block"
        )
        return grouped_tiles.applyInArrow(
            link_tile, "pool long, row long, doc_id long, root long"
        )

    blocks = save(_assign_blocks(members, similarity), most=F.max("n_blocks"))
    large_pools = blocks.rows.where(F.col("n_blocks") > 1)
    pivot_first = [F.col("row") != F.col("pool"), F.xxhash64("row")]
    anchors = top_k_per_group(large_pools, "pool", pivot_first, _N_ANCHORS)
    member_tiles = _tile_rows(
        blocks.rows, F.lit(0), F.col("block"), probes=True, target=True
    )
    anchor_tiles = _tile_rows(
        anchors, F.lit(0), _explode_range("n_blocks"), True, True, rank=F.col("pos")
    )
    if (blocks.metrics["most"] or 0) <= 1:
        return link_tiles(member_tiles).select("root", "doc_id")
    block_links = materialise(link_tiles(member_tiles.unionByName(anchor_tiles)))

    cluster_sizes = block_links.groupBy("pool", "root").count()
    main_roots = cluster_sizes.groupBy("pool").agg(
        F.max(F.struct("count", "root")).alias("main")
    )
    resolved = lookup(
        block_links,
        main_roots.select("pool", "main.root"),
        ["pool", "root"],
        "left_semi",
    )
    unresolved = large_pools.join(resolved, ["pool", "row"], "left_anti")
    unresolved = materialise(
        unresolved.select("pool", "row", "weight", F.col("n_blocks").alias("n"))
    )
    unresolved = save(_assign_blocks(unresolved, similarity), most=F.max("n_blocks"))
    links = block_links.select("root", "doc_id")
    probes = unresolved.rows
    if not unresolved.count:
        return links
    if regroup and unresolved.metrics["most"] > _MAX_PROBE_BLOCKS:
        is_oversized = F.col("n_blocks") > _MAX_PROBE_BLOCKS
        oversized = lookup(
            large_pools, probes.where(is_oversized).select("pool").distinct(), "pool"
        )
        refined_pools = _candidate_pools_by_full_set(
            member_texts.join(oversized, "row", "left_semi"), similarity
        )
        links = links.unionByName(
            _link_pools(refined_pools, member_texts, similarity, regroup=False)
        )
        probes = probes.where(~is_oversized)
    return links.unionByName(
        link_tiles(_cross_join_blocks(probes, large_pools)).select("root", "doc_id")
    )


def _cross_join_blocks(probes: DataFrame, members: DataFrame) -> DataFrame:
    """Build tiles pairing each block of ``probes`` with each of its pool's ``n`` member blocks."""
    probe_counts = probes.select("pool", F.col("n_blocks").alias("n")).distinct()
    targets = lookup(members, probe_counts, "pool")
    return _tile_rows(
        probes, F.col("block"), _explode_range("n"), probes=True, target=False
    ).unionByName(
        _tile_rows(
            targets, _explode_range("n"), F.col("block"), probes=False, target=True
        )
    )


def _assign_blocks(members: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    n_blocks = F.ceil(F.sum("weight") / similarity.block_shingles)
    block_counts = members.groupBy("pool").agg(
        F.least(n_blocks, F.count("*")).alias("n_blocks")
    )
    block = F.pmod(F.xxhash64("pool", "row"), F.col("n_blocks"))
    return lookup(members, block_counts, "pool").withColumn("block", block)


def _explode_range(count: str) -> Column:
    return F.explode(F.sequence(F.lit(0), F.col(count) - 1))


def _tile_rows(
    members: DataFrame,
    probe_block: Column,
    block: Column,
    probes: bool,
    target: bool,
    rank: Column | None = None,
) -> DataFrame:
    return members.select(
        "pool",
        "row",
        probe_block.alias("probe_block"),
        block.alias("block"),
        F.lit(probes).alias("is_probe"),
        F.lit(target).alias("is_target"),
        (F.lit(_N_ANCHORS + 1) if rank is None else rank).alias("rank"),
    )


def _link_tile(tile: pa.Table, similarity: SimilarityConfig) -> pa.Table:
    """Link a tile's probes to similar targets. Each cluster's root is its first row by rank."""
    tile = tile.sort_by([("rank", "ascending"), ("doc_id", "ascending")])
    shingle_sets = _TileShingleSets(
        Ragged.of_strings(tile["text"].combine_chunks()), similarity
    )
    is_pending = tile["is_target"].to_numpy().copy()
    roots = np.arange(len(tile))
    for probe in np.flatnonzero(tile["is_probe"].to_numpy()):
        is_pending[probe] = False
        matches = shingle_sets.similar_to(
            probe, np.flatnonzero(is_pending & (roots != roots[probe]))
        )
        if len(matches):
            merged_roots = roots[[probe, *matches]]
            roots[np.isin(roots, merged_roots)] = merged_roots.min()
    is_linked = np.bincount(roots)[roots] > 1
    doc_ids = tile["doc_id"].cast(pa.int64())
    links = [tile["pool"], tile["row"], doc_ids, doc_ids.take(roots)]
    return pa.table(links, ["pool", "row", "doc_id", "root"]).filter(is_linked)


class _TileShingleSets:
    """A tile's shingle sets, encoded as dense, order-preserving ids for array-based lookups."""

    def __init__(self, texts: Ragged, similarity: SimilarityConfig):
        self.similarity = similarity
        sets = similarity.shingle_sets(texts)
        unique_hashes, dense_ids = np.unique(sets.values, return_inverse=True)
        self.sets = sets.holding(dense_ids)
        self.sizes = sets.lengths
        self.absent = len(unique_hashes)
        positions = np.arange(similarity.sketch_size)
        self.sketches = np.full((len(sets), len(positions)), self.absent)
        self.sketches[positions < self.sizes[:, None]] = self.sets.heads(
            len(positions)
        ).values

    def similar_to(self, probe: int, candidates: np.ndarray) -> np.ndarray:
        percent = self.similarity.percent
        size = self.sizes[probe]
        sizes = self.sizes[candidates]
        candidates = candidates[
            100 * np.minimum(size, sizes) >= percent * np.maximum(size, sizes)
        ]
        if len(candidates):
            candidates = candidates[
                self._sketch_misses(probe, candidates) <= self.similarity.max_misses
            ]
        if len(candidates):
            candidate_sets = self.sets.take(candidates)
            overlap = candidate_sets.holding(
                self._marks(self.sets[probe])[candidate_sets.values]
            ).sums(int)
            candidates = candidates[
                100 * overlap >= percent * (size + candidate_sets.lengths - overlap)
            ]
        return candidates

    def _sketch_misses(self, probe: int, candidates: np.ndarray) -> np.ndarray:
        """Count how many of the k smallest values in each pair's union are not in both sketches."""
        k = self.similarity.sketch_size
        probe_sketch = self.sets[probe][:k]
        candidate_sketches = self.sketches[candidates]
        is_shared = self._marks(probe_sketch)[candidate_sketches]
        n_shared = is_shared.cumsum(axis=1)
        union_rank = (
            np.arange(1, k + 1)
            + np.searchsorted(probe_sketch, candidate_sketches, "right")
            - n_shared
        )
        union_size = (
            len(probe_sketch) + np.minimum(self.sizes[candidates], k) - n_shared[:, -1]
        )
        return np.minimum(union_size, k) - (is_shared & (union_rank <= k)).sum(axis=1)

    def _marks(self, values: np.ndarray) -> np.ndarray:
        mask = np.zeros(self.absent + 1, bool)
        mask[values] = True
        return mask


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign every document to its near-duplicate group, using four-word shingles."""
    docs = read_table(spark, data_dir, "documents")
    return find_near_duplicates(docs, SimilarityConfig(shingle_words=4))
