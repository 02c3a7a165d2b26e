"""Multi-pattern document search that processes one size-bounded block of patterns per pass."""

from collections.abc import Callable, Iterator
from typing import Protocol

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinelake.llm.tables import sanitize_text
from cinelake.llm.tasks import map_texts
from cinelake.operators.joins import lookup_summary
from cinelake.sources.scratch import read_union, save


class PatternIndex(Protocol):
    def search(self, texts: pa.Array) -> Iterator[pa.Array]:
        """Yield results in chunks, with one list of matches per text."""


def search_in_passes(
    docs: DataFrame,
    patterns: DataFrame,
    build_index: Callable[[list[tuple]], PatternIndex],
    matches_type: str,
    max_block_bytes: int,
) -> DataFrame:
    """Return each row of ``docs`` as a ``row`` struct with the sorted ``matches`` in its ``text``.

    If the patterns fit in one block (the usual case), the plan is lazy and needs no shuffle. Each
    additional block adds a pass, so a task holds only one index at a time. Intermediate passes
    write only their matches, with a digest of the text as the join key back to the input rows.
    """
    rows = docs.select(F.struct("*").alias("row"))
    empty_matches = F.array().cast(matches_type)
    digest = F.unhex(F.sha2(sanitize_text("row.text"), 256)).alias("digest")
    result = rows.withColumn("matches", empty_matches)
    saved_passes = []
    index = None
    for block in _bounded_blocks(patterns, max_block_bytes):
        if index:
            hits = result.where(F.size("matches") > 0).select(digest, "matches")
            saved_passes.append(save(hits.distinct()))
            index.unpersist()
        index = docs.sparkSession.sparkContext.broadcast(build_index(block))
        result = rows.withColumn("matches", _matches(index, matches_type))
    if saved_passes:
        all_matches = F.flatten(F.collect_list("matches")).alias("earlier")
        prior_matches = read_union(saved_passes).groupBy("digest").agg(all_matches)
        result = lookup_summary(
            result.select("*", digest), prior_matches, "digest", "left"
        )
        result = result.withColumn(
            "matches", F.concat("matches", F.coalesce("earlier", empty_matches))
        )
    return result.select(
        "row", F.sort_array(F.array_distinct("matches")).alias("matches")
    )


def _matches(index: Broadcast, matches_type: str) -> Column:
    return map_texts(lambda texts: index.value.search(texts), "row.text", matches_type)


def _bounded_blocks(patterns: DataFrame, max_bytes: int) -> Iterator[list[tuple]]:
    """Yield deduplicated pattern rows in blocks with at most ``max_bytes`` of ``text``.

    A row that exceeds the limit gets its own block.
    """
    size = F.octet_length("text") + 1
    saved = save(patterns.distinct(), n_bytes=F.sum(size))
    n_partitions = (saved.metrics["n_bytes"] or 0) // max_bytes + 1
    block, block_bytes = [], 0
    for *row, n_bytes in (
        saved.rows.repartition(n_partitions).select("*", size).toLocalIterator()
    ):
        if block and block_bytes + n_bytes > max_bytes:
            yield block
            block, block_bytes = [], 0
        block.append(tuple(row))
        block_bytes += n_bytes
    saved.release()
    if block:
        yield block
