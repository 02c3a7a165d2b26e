"""Fuzzy matching of likely duplicate people: the same birth year and nearly the same name.

Symmetric-delete blocking avoids comparing all pairs of names within a birth year. Two spellings
at edit distance 1 share a variant formed by deleting at most one character from each. Each distinct
spelling is indexed by its deletion variants, and only spellings that share one are compared.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.graph.components import label_components
from cinelake.operators.crowds import Crowds
from cinelake.operators.joins import lookup, lookup_summary
from cinelake.operators.pairs import pairs_within_groups, tiled_join
from cinelake.plans.basics.credits import get_acting_credits, count_credits
from cinelake.registry import query
from cinelake.sources.catalogue import DataFolder
from cinelake.sources.scratch import materialise


def normalised_name() -> Column:
    """Lowercase and trim ``primaryname`` and collapse repeated spaces. Accents are preserved."""
    return F.lower(F.trim(F.regexp_replace("primaryname", " {2,}", " ")))


def find_duplicates(people: DataFrame) -> DataFrame:
    """Find pairs of people with the same birth year and normalised names 0 or 1 ``edits`` apart."""
    person_names, spellings = _index_spellings(people)
    exact_matches = spellings.where(F.col("n_people") > 1).select(
        "birthyear", "name", F.col("name").alias("other_name")
    )
    matches = exact_matches.unionByName(
        _find_single_edit_pairs(spellings).select(exact_matches.columns)
    )
    candidates = materialise(lookup(person_names, matches, ["birthyear", "name"]))
    other_names = person_names.toDF("other", "birthyear", "other_name")
    is_fuzzy_match = F.col("name") != F.col("other_name")
    return (
        tiled_join(candidates, other_names, ["birthyear", "other_name"])
        .where(is_fuzzy_match | (F.col("nconst") < F.col("other")))
        .select(
            F.least("nconst", "other").alias("nconst_a"),
            F.greatest("nconst", "other").alias("nconst_b"),
            "birthyear",
            is_fuzzy_match.cast("int").alias("edits"),
        )
    )


def merge_identities(people: DataFrame, acting_credits: DataFrame) -> DataFrame:
    """Cluster likely duplicates and map each person to their cluster's smallest id, ``kept_id``.

    ``n_entries`` and ``merged_credits`` are the cluster's record and credit counts. Connected
    components are computed over spellings rather than people, so the cost of identical names is
    linear rather than quadratic.
    """
    person_names, spellings = _index_spellings(people)
    components = label_components(
        _find_single_edit_pairs(spellings).select("a", "b")
    ).toDF("spelling", "chain")
    is_duplicated = (F.col("n_people") > 1) | F.col("chain").isNotNull()
    duplicate_spellings = spellings.join(components, "spelling", "left").where(
        is_duplicated
    )
    cluster_members = materialise(
        lookup(person_names, duplicate_spellings, ["birthyear", "name"])
        .join(count_credits(acting_credits), "nconst", "left")
        .select(
            "nconst", F.coalesce("chain", "spelling").alias("identity"), "n_credits"
        )
    )
    cluster_stats = cluster_members.groupBy("identity").agg(
        F.min("nconst").alias("kept_id"),
        F.count("*").alias("n_entries"),
        F.zeroifnull(F.sum("n_credits")).alias("merged_credits"),
    )
    return lookup(cluster_members, cluster_stats, "identity").drop(
        "identity", "n_credits"
    )


def _index_spellings(people: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return people with a birth year and name, and a ``spelling`` id per distinct combination."""
    person_names = materialise(
        people.select("nconst", "birthyear", normalised_name().alias("name")).where(
            F.col("birthyear").isNotNull() & (F.col("name") != "")
        )
    )
    counts = person_names.groupBy("birthyear", "name").agg(
        F.count("*").alias("n_people")
    )
    return person_names, materialise(
        counts.withColumn("spelling", F.monotonically_increasing_id())
    )


def _find_single_edit_pairs(spellings: DataFrame) -> DataFrame:
    """Find spellings ``a`` and ``b`` with the same birth year and an edit distance of 1.

    Each pair is returned once, with its ``name`` and ``other_name``.
    """
    name, delete_pos = F.col("name"), F.col("gap")
    # Position 0 deletes nothing. Hashing gives a fixed-size blocking key for any name length.
    deletion_variant = F.concat(
        F.substring(name, 1, delete_pos - 1), F.substr(name, delete_pos + 1)
    )
    deletion_index = spellings.withColumn(
        "gap", F.explode(F.sequence(F.lit(0), F.length(name)))
    ).select(F.xxhash64("birthyear", deletion_variant).alias("remainder"), "spelling")
    is_shared = F.min("spelling") < F.max("spelling")
    blocks = deletion_index.groupBy("remainder").agg(is_shared.alias("shared"))
    candidates = materialise(
        lookup_summary(deletion_index, blocks.where("shared"), "remainder", "left_semi")
    )
    pairs = pairs_within_groups(
        candidates, "spelling", Crowds.find(candidates, "remainder")
    )
    pairs = pairs.select("a", "b").distinct()
    name_lookup = spellings.select("spelling", "birthyear", "name")
    pairs = lookup(pairs, name_lookup.toDF("a", "birthyear", "name"), "a")
    pairs = lookup(pairs, name_lookup.toDF("b", "other_year", "other_name"), "b")
    return pairs.where(
        (F.col("birthyear") == F.col("other_year"))
        & (F.levenshtein(name, "other_name", 1) == 1)
    )


@query
def duplicate_people(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of likely duplicate people, whose credits are split across two profiles."""
    return find_duplicates(DataFolder(spark, data_dir).people)


@query
def person_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the canonical id and merged credit count for each likely duplicate person."""
    data = DataFolder(spark, data_dir)
    return merge_identities(data.people, get_acting_credits(data.credits))
