"""Pair generation within groups, with large groups split into tiles across multiple tasks.

Intended for results that consist of pairs, such as co-stars. Callers that do not need every pair
should reduce their input first, or avoid this module altogether.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinelake.operators.crowds import HOT_KEY_THRESHOLD, Crowds
from cinelake.operators.joins import broadcast_if_small, lookup
from cinelake.operators.keys import Keys, as_key_list
from cinelake.sources.scratch import materialise, save


def pairs_within_groups(
    df: DataFrame, member_col: str, hot_keys: Crowds, counted: bool = False
) -> DataFrame:
    """Return one row per group and pair of distinct members, with ``a < b``.

    All columns except ``member_col`` form the grouping key. They must be non-null and include the
    key columns of ``hot_keys``. If ``counted`` is set, ``n_pairings`` is the product of the row
    counts of ``a`` and ``b`` in the group; duplicate rows are never paired individually.
    """
    group_cols = [name for name in df.columns if name != member_col]
    collect = F.collect_list if counted else F.collect_set
    member_lists = (
        hot_keys.outside(df)
        .groupBy(group_cols)
        .agg(collect(member_col).alias("_members"))
    )
    pairs = (
        _counted_pairs(member_lists)
        if counted
        else explode_pairs(member_lists, "_members")
    )
    if not hot_keys:
        return pairs
    member_counts = materialise(
        hot_keys.inside(df).groupBy(*group_cols, member_col).count()
    )
    left, right = (
        member_counts.toDF(*group_cols, name, f"_rows_{name}") for name in ("a", "b")
    )
    hot_key_pairs = (
        tiled_join(left, right, group_cols, hot_keys.max_rows)
        .where(F.col("a") < F.col("b"))
        .withColumn("n_pairings", F.col("_rows_a") * F.col("_rows_b"))
    )
    return pairs.unionByName(hot_key_pairs.select(pairs.columns))


def explode_pairs(df: DataFrame, array_col: str) -> DataFrame:
    """Explode an array of distinct values into pairs with ``a < b``. The array must be small."""
    return (
        df.withColumn("a", F.explode(array_col))
        .withColumn("b", F.explode(array_col))
        .where(F.col("a") < F.col("b"))
        .drop(array_col)
    )


def mirror_pairs(pairs: DataFrame, first_col: str, second_col: str) -> DataFrame:
    """Emit (``a``, ``b``) in both orders as ``first_col`` and ``second_col``, keeping other columns.

    Aggregating pairs in one order and mirroring them afterwards halves the shuffle size.
    """
    mirrored = F.stack(F.lit(2), "a", "b", "b", "a").alias(first_col, second_col)
    return pairs.select(
        mirrored, *[name for name in pairs.columns if name not in ("a", "b")]
    )


def _counted_pairs(member_lists: DataFrame) -> DataFrame:
    """Explode ``_members``, which may contain duplicates, into pairs with their ``n_pairings``."""
    n_rows = F.size("_members")
    occurrences = F.transform(
        "_different", lambda x: n_rows - F.size(F.array_remove("_members", x))
    )
    n_pairings = F.coalesce(F.get("_copies", "_i") * F.get("_copies", "_j"), F.lit(1))
    return (
        member_lists.withColumn("_different", F.array_distinct("_members"))
        .withColumn("_copies", F.when(F.size("_different") < n_rows, occurrences))
        .select("*", F.posexplode("_different").alias("_i", "a"))
        .select("*", F.posexplode("_different").alias("_j", "b"))
        .where(F.col("a") < F.col("b"))
        .select(
            *member_lists.columns[:-1],
            "a",
            "b",
            n_pairings.cast("bigint").alias("n_pairings"),
        )
    )


def tiled_join(
    left: DataFrame, right: DataFrame, on: Keys, tile_side: int = HOT_KEY_THRESHOLD
) -> DataFrame:
    """Inner join with two-sided salting, spreading keys skewed on both sides across many tasks.

    Each side of a key is hashed into bands of about ``tile_side`` rows, and each combination of a
    left and a right band is joined as a separate tile. Adaptive query execution cannot do this: it
    detects skew from input size, and these keys have a small input but a large output.
    """
    keys = as_key_list(on)
    tagged_keys = left.select(*keys, F.lit(True).alias("_is_left")).unionByName(
        right.select(*keys, F.lit(False).alias("_is_left"))
    )
    band_counts = (
        tagged_keys.groupBy(*keys)
        .agg(
            F.ceil(F.count_if("_is_left") / tile_side).alias("_left_bands"),
            F.ceil(F.count_if(~F.col("_is_left")) / tile_side).alias("_right_bands"),
        )
        .where(F.greatest("_left_bands", "_right_bands") > 1)
    )
    hot_keys = save(band_counts)
    if not hot_keys.count:
        return left.join(right, keys)

    tile_keys = [*keys, "_left_band", "_right_band"]
    # An explicit partition count stops AQE from coalescing tiles based on their small input size.
    n_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def salt_and_replicate(
        df: DataFrame, own_band_col: str, other_band_col: str
    ) -> DataFrame:
        own_band = F.pmod(F.xxhash64(*df.columns), _band_count(own_band_col))
        other_bands = F.explode(F.sequence(F.lit(0), _band_count(other_band_col) - 1))
        return (
            lookup(df, broadcast_if_small(hot_keys), keys, "left")
            .select(
                *df.columns,
                own_band.alias(own_band_col),
                other_bands.alias(other_band_col),
            )
            .repartition(n_partitions, *tile_keys)
        )

    tiled_left = salt_and_replicate(left, "_left_band", "_right_band")
    tiled_right = salt_and_replicate(right, "_right_band", "_left_band")
    return tiled_left.join(tiled_right.hint("merge"), tile_keys).drop(
        "_left_band", "_right_band"
    )


def _band_count(band_col: str) -> Column:
    return F.greatest(f"{band_col}s", F.lit(1))
