"""Rating prediction for recent and unreleased titles, trained on older ones.

The baseline is the mean rating of the title's type. Each genre and person is target-encoded as the
mean residual of their other titles against that baseline. A linear model learns the weight of each
feature group.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.functions.lists import distinct_values
from cinelake.models.fitting import CUTOFF_YEAR, fit_linear
from cinelake.operators.joins import lookup, lookup_summary
from cinelake.plans.basics.credits import (
    ACTING_CATEGORIES,
    DIRECTING_CATEGORIES,
    is_credited_as,
)
from cinelake.plans.basics.titles import get_non_null_ratings, where_present
from cinelake.registry import query
from cinelake.sources.catalogue import Catalogue, DataFolder
from cinelake.sources.scratch import materialise, save

# Smoothing pseudo-count: each mean is computed as if it included this many average titles.
PRIOR_TITLES = 6
LOWEST_RATING, HIGHEST_RATING = 1.0, 10.0
_FEATURE_GROUPS = ("genres", "directors", "cast", "crew")


def predict_ratings(catalogue: Catalogue, cutoff_year: int = CUTOFF_YEAR) -> DataFrame:
    """Return ``predicted_rating`` and ``actual_rating`` for titles from ``cutoff_year`` onwards."""
    is_test = F.col("startyear") >= cutoff_year
    titles = save(
        catalogue.titles.select("tconst", "titletype", "startyear", "genres")
        .join(get_non_null_ratings(catalogue.ratings), "tconst", "left")
        .withColumn("label", F.when(~is_test, F.col("averagerating").cast("double")))
        .where(is_test | F.col("label").isNotNull()),
        overall=F.zeroifnull(F.avg("label")),
    )
    prior = PRIOR_TITLES * titles.metrics["overall"]
    type_mean = (F.zeroifnull(F.sum("label")) + prior) / (
        F.count("label") + PRIOR_TITLES
    )
    type_means = titles.rows.groupBy("titletype").agg(type_mean.alias("type_mean"))
    examples = lookup_summary(titles.rows, type_means, "titletype").withColumn(
        "surprise", F.col("label") - F.col("type_mean")
    )

    encodings = _target_encode_features(examples, catalogue.credits)
    feature_cols = [name for name in encodings.columns if name != "tconst"]
    examples = materialise(
        examples.drop("genres")
        .join(encodings, "tconst", "left")
        .fillna(0, feature_cols)
    )
    predicted_residual = fit_linear(
        where_present(examples, "surprise"), feature_cols, "surprise"
    )
    estimate = F.col("type_mean") + predicted_residual
    clipped = (
        F.when(estimate < LOWEST_RATING, LOWEST_RATING)
        .when(estimate > HIGHEST_RATING, HIGHEST_RATING)
        .otherwise(estimate)
    )
    return examples.where(is_test).select(
        "tconst",
        clipped.alias("predicted_rating"),
        F.col("averagerating").alias("actual_rating"),
    )


def _target_encode_features(titles: DataFrame, credits: DataFrame) -> DataFrame:
    """Return each title's mean target encoding per feature group, plus one pooled over its people.

    Encodings are leave-one-out: a title's own residual (``surprise``) is excluded, so training
    titles are encoded the same way as test titles.
    """
    feature_group = (
        F.when(is_credited_as(DIRECTING_CATEGORIES), _FEATURE_GROUPS.index("directors"))
        .when(is_credited_as(ACTING_CATEGORIES), _FEATURE_GROUPS.index("cast"))
        .otherwise(_FEATURE_GROUPS.index("crew"))
    )
    people = (
        lookup(
            where_present(credits, "nconst"),
            titles.select("tconst", "surprise"),
            "tconst",
        )
        .groupBy("tconst", "surprise", F.col("nconst").alias("trait"))
        .agg(F.min(feature_group).alias("kind"))
    )
    genres = titles.select(
        "tconst",
        "surprise",
        F.explode(distinct_values("genres")).alias("trait"),
        F.lit(_FEATURE_GROUPS.index("genres")).alias("kind"),
    )
    is_person = F.col("kind") != _FEATURE_GROUPS.index("genres")
    features = materialise(
        people.unionByName(genres).withColumn("is_person", is_person)
    )
    totals = features.groupBy("trait", "is_person").agg(
        F.sum("surprise").alias("total"), F.count("surprise").alias("n_titles")
    )
    n_others = F.col("n_titles") - F.col("surprise").isNotNull().cast("int")
    encoding = (F.col("total") - F.zeroifnull("surprise")) / (n_others + PRIOR_TITLES)
    confidence = n_others / (n_others + PRIOR_TITLES)
    pooled = F.sum(F.when(is_person, encoding)) / (
        1 + F.sum(F.when(is_person, confidence))
    )
    group_means = [
        F.avg(F.when(F.col("kind") == index, F.zeroifnull(encoding))).alias(name)
        for index, name in enumerate(_FEATURE_GROUPS)
    ]
    by_title = lookup(features, totals, ["trait", "is_person"]).groupBy("tconst")
    return by_title.agg(*group_means, pooled.alias("everyone"))


@query
def predict_title_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict ratings of recent and unreleased titles from their type, genres, cast and crew."""
    return predict_ratings(DataFolder(spark, data_dir))
