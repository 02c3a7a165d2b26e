"""Genre prediction from a title's hashed features: the words in its names and its credited people.

Each feature (``clue``) votes for the genres of the training titles that have it, weighted by how
far a genre's share among those titles exceeds its overall share. A feature that occurs across all
genres, such as a prolific presenter, carries little weight.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinelake.functions.lists import distinct_values
from cinelake.models.fitting import is_held_out
from cinelake.operators.joins import broadcast_if_small, lookup
from cinelake.operators.ranking import first_per_group
from cinelake.plans.basics.titles import where_present
from cinelake.registry import query
from cinelake.sources.catalogue import DataFolder
from cinelake.sources.scratch import materialise, save

# Smoothing pseudo-count added to each feature's total, shrinking the votes of rare features.
PRIOR_MENTIONS = 5
_WORD = r"[\p{L}\p{M}\p{N}]+"


def predict_genres(titles: DataFrame, credits: DataFrame) -> DataFrame:
    """Return ``predicted_genre`` for each title that has no genre or is ``held_out``.

    Titles with no known features fall back to the most common genre.
    """
    has_genre = F.size(distinct_values("genres")) > 0
    held_out = has_genre & is_held_out("tconst")
    # Mask the genres of the titles to be predicted to prevent label leakage.
    train_labels = F.when(has_genre & ~held_out, distinct_values("genres"))
    titles = titles.withColumns({"held_out": held_out, "genres": train_labels})

    features = materialise(_extract_hashed_features(titles, credits))
    genre_counts = save(
        titles.select(F.explode("genres").alias("genre")).groupBy("genre").count(),
        n_mentions=F.sum("count"),
        commonest=F.min_by("genre", F.struct(-F.col("count"), "genre")),
    )
    cooccurrences = (
        features.select("clue", F.explode("genres").alias("genre"))
        .groupBy("clue", "genre")
        .agg(F.count("*").alias("n_seen"))
        .withColumn("n_all", F.sum("n_seen").over(Window.partitionBy("clue")))
    )
    n_expected = F.col("n_all") * (
        F.col("count") / F.lit(genre_counts.metrics["n_mentions"])
    )
    excess_share = (F.col("n_seen") - n_expected) / (F.col("n_all") + PRIOR_MENTIONS)
    # Integer votes sum exactly, so the prediction does not depend on row order.
    votes = (
        lookup(cooccurrences, broadcast_if_small(genre_counts), "genre")
        .select("clue", "genre", F.ceil(excess_share * 2**24).alias("vote"))
        .where(F.col("vote") > 0)
    )

    is_unlabelled = F.col("genres").isNull()
    score = F.sum("vote").alias("score")
    scores = (
        lookup(features.where(is_unlabelled), votes, "clue")
        .groupBy("tconst", "genre")
        .agg(score)
    )
    top_genres = first_per_group(scores, "tconst", [F.desc("score"), "genre"])
    prediction = F.coalesce("genre", F.lit(genre_counts.metrics["commonest"])).alias(
        "predicted_genre"
    )
    scored_titles = titles.where(is_unlabelled).join(top_genres, "tconst", "left")
    return scored_titles.select("tconst", "held_out", prediction)


def _extract_hashed_features(titles: DataFrame, credits: DataFrame) -> DataFrame:
    """Return ``tconst``, ``genres`` and a 64-bit hash (``clue``) per distinct title feature."""
    names = F.lower(F.concat_ws(" ", "primarytitle", "originaltitle"))
    words = F.array_distinct(F.regexp_extract_all(names, F.lit(_WORD), 0))
    people = where_present(credits, "nconst").select("tconst", "nconst").distinct()

    def hash_feature(df: DataFrame, column: str) -> DataFrame:
        return df.select(
            "tconst", "genres", F.xxhash64(F.lit(column), column).alias("clue")
        )

    word_features = hash_feature(titles.withColumn("word", F.explode(words)), "word")
    return word_features.unionByName(
        hash_feature(lookup(people, titles, "tconst"), "nconst")
    )


@query
def predict_title_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict missing genres with a model trained on the names and credits of labelled titles."""
    catalogue = DataFolder(spark, data_dir)
    return predict_genres(catalogue.titles, catalogue.credits)
