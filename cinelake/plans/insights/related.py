"""Exact top-k similarity join on title casts, without comparing all of a person's titles pairwise.

Related titles share at least one *duo*, a pair of cast members. Using duos as the join key means
that one person, such as a presenter with a million titles, generates no candidates alone. Titles
that share ``n`` people share ``n(n-1)/2`` duos, so the duo count also gives the overlap size.

Two kinds of skew are handled separately: a *frequent* duo has too many titles to self-join, and a
*large* cast has too many duos to enumerate. Both paths exclude a title's most frequent duo or
person from the candidate join and add it back with a lookup, so that hot key alone never causes a
quadratic join.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinelake.operators.crowds import Crowds
from cinelake.operators.joins import lookup
from cinelake.operators.keys import repartition_and_group
from cinelake.operators.pairs import explode_pairs, tiled_join
from cinelake.operators.ranking import SortOrder, first_per_group, top_k_per_group
from cinelake.plans.basics.credits import get_acting_credits
from cinelake.plans.reports.rankings import DEFAULT_TOP_K
from cinelake.registry import query
from cinelake.sources.catalogue import DataFolder
from cinelake.sources.scratch import materialise

MAX_TITLES_PER_DUO = 128
MAX_CREDITS_PER_CAST = 128

_RELATED_COLUMNS = ["related_tconst", "related_size"]
_TITLE_PAIR_COLUMNS = ["tconst", "size", *_RELATED_COLUMNS]


def find_related_titles(
    acting_credits: DataFrame,
    k: int = DEFAULT_TOP_K,
    max_titles_per_duo: int = MAX_TITLES_PER_DUO,
    max_credits_per_cast: int = MAX_CREDITS_PER_CAST,
) -> DataFrame:
    """Return each title's ``k`` most similar titles among those sharing at least two cast members.

    ``similarity`` is the Jaccard index of the two casts. The two thresholds only select the
    execution strategy; they never change the result.
    """
    large_cast_keys = Crowds.find(acting_credits, "tconst", max_credits_per_cast)
    casts = materialise(
        large_cast_keys.outside(acting_credits)
        .groupBy("tconst")
        .agg(F.collect_set("nconst").alias("people"))
        .withColumn("size", F.size("people"))
        .where(F.col("size") > 1)
    )
    top_k = _rank_overlaps_by_duos(
        explode_pairs(casts, "people"), k, max_titles_per_duo
    )
    if large_cast_keys:
        overlaps = _find_large_cast_overlaps(
            large_cast_keys.inside(acting_credits), casts
        )
        top_k = _top_k_by_similarity(
            overlaps.unionByName(top_k.select(overlaps.columns)), k
        )
    return top_k.select("tconst", "pos", "related_tconst", "n_shared", "similarity")


def _rank_overlaps_by_duos(
    duos: DataFrame, k: int, max_titles_per_duo: int
) -> DataFrame:
    """Match titles on shared duos and return the top ``k`` per title, ranked by similarity."""
    # A hash is a smaller grouping key than two ids. At worst, a collision marks a duo as frequent.
    duos = duos.withColumn("duo_hash", F.xxhash64("a", "b"))
    hot_keys = Crowds.find(duos, "duo_hash", max_titles_per_duo)
    matches = (
        repartition_and_group(hot_keys.outside(duos), ["a", "b"])
        .agg(F.collect_list(F.struct("tconst", "size")).alias("titles"))
        .where(F.size("titles") > 1)
        .withColumn("related_tconst", F.col("titles.tconst"))
        .withColumn("related_size", F.col("titles.size"))
        .select(F.inline("titles"), *_RELATED_COLUMNS, F.lit(1).alias("n_duos"))
    )
    if hot_keys:
        return _rank_with_frequent_duos(matches, hot_keys.inside(duos), k)
    return _top_k_by_similarity(_with_n_shared(_count_shared_duos(matches)), k)


def _count_shared_duos(matches: DataFrame) -> DataFrame:
    """Sum ``n_duos`` per title pair, from rows with arrays of related titles and cast sizes.

    The two thresholds bound the matches per title, so they are shuffled once, before exploding,
    then aggregated and ranked within each partition. The partition count is doubled because both
    steps share a task's memory. A match with ``n_duos == 0`` sets ``on_staples``, which flags the
    pair as found through frequent duos.
    """
    n_partitions = 2 * int(
        matches.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    return (
        matches.repartition(n_partitions, "tconst")
        .select("tconst", "size", F.inline(F.arrays_zip(*_RELATED_COLUMNS)), "n_duos")
        .where(F.col("tconst") != F.col("related_tconst"))
        .groupBy(_TITLE_PAIR_COLUMNS)
        .agg(
            F.sum("n_duos").alias("n_duos"),
            F.bool_or(F.col("n_duos") == 0).alias("on_staples"),
        )
    )


def _with_n_shared(pairs: DataFrame) -> DataFrame:
    n_shared = F.rint((1 + F.sqrt(1 + 8 * F.col("n_duos"))) / 2).cast("bigint")
    return pairs.withColumn("n_shared", n_shared)


def _with_similarity(overlaps: DataFrame) -> DataFrame:
    union_size = F.col("size") + F.col("related_size") - F.col("n_shared")
    return overlaps.withColumn("similarity", F.col("n_shared") / union_size)


def _similarity_order() -> SortOrder:
    return [F.desc("similarity"), "related_tconst"]


def _top_k_by_similarity(overlaps: DataFrame, k: int) -> DataFrame:
    return top_k_per_group(_with_similarity(overlaps), "tconst", _similarity_order(), k)


def _split_by_frequent_duos(pairs: DataFrame, k: int) -> tuple[DataFrame, DataFrame]:
    """Return the final top ``k`` for titles sharing no frequent duo, and all pairs for the rest."""
    rank_window = Window.partitionBy("tconst").orderBy(*_similarity_order())
    full_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    rank = F.row_number().over(rank_window).cast("bigint")
    needs_rerank = F.col("is_open")
    ranked = materialise(
        _with_similarity(_with_n_shared(pairs))
        .withColumns(
            {"pos": rank, "is_open": F.bool_or("on_staples").over(full_window)}
        )
        .where(needs_rerank | (F.col("pos") <= k))
    )
    return ranked.where(~needs_rerank), ranked.where(needs_rerank).select(
        *_TITLE_PAIR_COLUMNS, "n_duos"
    )


def _rank_with_frequent_duos(
    matches: DataFrame, frequent_duos: DataFrame, k: int
) -> DataFrame:
    """Combine regular ``matches`` with the counts and candidates from frequent duos, then rank.

    Titles with the same frequent duos form a group, keyed by ``troupe``. Groups are compared
    instead of titles, and only if they share a duo other than the left group's most frequent one.
    Among titles that share equally many frequent duos with a group, a smaller cast and then a
    smaller id always ranks first. Only the first ``k + 1`` (allowing for a self-match) can
    therefore reach the top ``k`` on frequent duos alone.
    """
    title_duos = materialise(
        frequent_duos.groupBy("tconst", "size")
        .agg(F.sort_array(F.collect_list(F.struct("a", "b"))).alias("duos"))
        .withColumn("troupe", F.unhex(F.sha2(F.to_json("duos"), 256)))
    )
    titles = title_duos.drop("duos")
    title_groups = title_duos.select("tconst", "troupe")
    group_duos = materialise(title_duos.select("troupe", F.inline("duos")).distinct())
    top_duos, other_duos = _split_most_frequent_member(
        group_duos, group_duos, "troupe", ["a", "b"]
    )

    def add_top_duo_overlap(pairs: DataFrame) -> DataFrame:
        return _add_most_frequent_member_overlap(
            pairs, top_duos, _with_related_prefix(group_duos), "troupe", "n_staples"
        )

    group_overlaps = materialise(
        tiled_join(other_duos, _with_related_prefix(group_duos), ["a", "b"])
        .groupBy("troupe", "related_troupe")
        .agg(F.count("*").alias("n_staples"))
    )
    sort_cols = ["related_size", "related_tconst"]
    top_titles = materialise(
        top_k_per_group(
            _with_related_prefix(titles), "related_troupe", sort_cols, k + 1
        )
    )
    overlap_matches = lookup(
        add_top_duo_overlap(group_overlaps), top_titles, "related_troupe"
    )
    titles_by_duo = lookup(
        _with_related_prefix(group_duos), top_titles, "related_troupe"
    )
    top_duo_matches = lookup(
        top_duos,
        top_k_per_group(titles_by_duo, ["a", "b"], sort_cols, k + 1),
        ["a", "b"],
    )
    candidates = top_k_per_group(
        overlap_matches, ["troupe", "n_staples"], sort_cols, k + 1
    )
    candidates = candidates.select("troupe", *sort_cols).union(
        top_duo_matches.select("troupe", *sort_cols)
    )

    candidate_pairs = lookup(titles, candidates, "troupe").select(
        *_TITLE_PAIR_COLUMNS, F.lit(0).alias("n_duos")
    )
    candidate_pairs = candidate_pairs.withColumns(
        {name: F.array(name) for name in _RELATED_COLUMNS}
    )
    finalised, pairs = _split_by_frequent_duos(
        _count_shared_duos(matches.unionByName(candidate_pairs)), k
    )
    pairs = lookup(pairs, title_groups, "tconst", "left")
    pairs = lookup(pairs, _with_related_prefix(title_groups), "related_tconst", "left")
    pairs = add_top_duo_overlap(
        lookup(pairs, group_overlaps, ["troupe", "related_troupe"], "left")
    )
    pairs = pairs.select(
        *_TITLE_PAIR_COLUMNS, (F.col("n_duos") + F.col("n_staples")).alias("n_duos")
    )
    top_k = _top_k_by_similarity(_with_n_shared(pairs), k)
    return top_k.unionByName(finalised.select(top_k.columns))


def _find_large_cast_overlaps(
    large_cast_credits: DataFrame, other_casts: DataFrame
) -> DataFrame:
    """Find overlaps where either cast is large by joining on individual cast members.

    A match needs two shared people, so the large cast's most frequent member can be excluded from
    the join without missing any pair.
    """
    members = large_cast_credits.distinct()
    cast_sizes = members.groupBy("tconst").agg(F.count("*").alias("size"))
    large_cast_members = materialise(lookup(members, cast_sizes, "tconst"))
    other_cast_members = other_casts.select(
        "tconst", "size", F.explode("people").alias("nconst")
    )
    all_members = large_cast_members.withColumn("is_large", F.lit(True)).unionByName(
        other_cast_members.withColumn("is_large", F.lit(False))
    )
    most_frequent, probe_members = _split_most_frequent_member(
        large_cast_members, all_members, "tconst", ["nconst"]
    )
    candidates = (
        tiled_join(probe_members, _with_related_prefix(all_members), "nconst")
        .where(F.col("tconst") != F.col("related_tconst"))
        .groupBy(*_TITLE_PAIR_COLUMNS, "is_large")
        .agg(F.count("*").alias("n_shared"))
    )
    casts = _with_related_prefix(all_members.select("tconst", "nconst"))
    pairs = _add_most_frequent_member_overlap(
        candidates, most_frequent, casts, "tconst", "n_shared"
    ).where("n_shared > 1")
    reversed_pairs = pairs.where(~F.col("is_large")).select(
        "related_tconst", "related_size", "tconst", "size", "n_shared"
    )
    return pairs.drop("is_large").union(reversed_pairs)


def _split_most_frequent_member(
    df: DataFrame, all_members: DataFrame, group_key: str, member_keys: list[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into each group's most frequent member in ``all_members`` and the other rows."""
    with_counts = lookup(df, all_members.groupBy(member_keys).count(), member_keys)
    most_frequent = first_per_group(
        with_counts, group_key, [F.desc("count"), *member_keys]
    ).select(group_key, *member_keys)
    most_frequent = materialise(most_frequent)
    return most_frequent, materialise(
        df.join(most_frequent, most_frequent.columns, "left_anti")
    )


def _add_most_frequent_member_overlap(
    pairs: DataFrame,
    most_frequent: DataFrame,
    related: DataFrame,
    group_key: str,
    count_col: str,
) -> DataFrame:
    """Increment ``count_col`` where the related side contains the group's most frequent member."""
    with_member = lookup(pairs, most_frequent, group_key, "left")
    flagged = lookup(
        with_member, related.withColumn("_found", F.lit(1)), related.columns, "left"
    )
    updated = flagged.withColumn(
        count_col, F.zeroifnull(count_col) + F.zeroifnull("_found")
    )
    return updated.select(pairs.columns)


def _with_related_prefix(df: DataFrame) -> DataFrame:
    columns = ("tconst", "size", "troupe")
    return df.withColumnsRenamed({name: f"related_{name}" for name in columns})


@query
def related_titles_by_cast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each title's ten most similar titles by cast overlap."""
    return find_related_titles(get_acting_credits(DataFolder(spark, data_dir).credits))
