"""Career-based models: birth year regression and k-means clustering of actor careers."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.functions.ratings import mean_rating
from cinelake.functions.years import years_between
from cinelake.models.fitting import fit_linear, is_held_out, with_feature_vector
from cinelake.operators.joins import lookup
from cinelake.plans.basics.credits import get_acting_credits, with_release_year
from cinelake.plans.basics.titles import filter_titles_with_year, get_non_null_ratings
from cinelake.registry import query
from cinelake.sources.catalogue import Catalogue, DataFolder
from cinelake.sources.scratch import save

N_CAREER_TYPES = 8
# Professions that tend to have a distinct age at debut.
_PROFESSIONS = ("actor", "actress", "self", "director", "writer", "producer")
# Debut ages more than this many IQRs beyond the quartiles are treated as data entry errors.
_OUTLIER_FENCE = 3
_SEED = 7


def estimate_births(catalogue: Catalogue) -> DataFrame:
    """Return ``estimated_birthyear`` for people whose birth year is missing or held out.

    Only people with a dated credit are included. Age at debut is regressed on career start,
    career length, credit count and professions.
    """
    debut = F.min("startyear")
    features = {
        "debut": debut,
        "span": years_between(debut, F.max("startyear")),
        "centre": F.avg("startyear") - debut,
        "output": F.ln(F.count("*")),
        **{
            role: F.count_if(F.col("category") == role) / F.count("*")
            for role in _PROFESSIONS
        },
    }
    careers = (
        with_release_year(catalogue.credits, catalogue.titles)
        .groupBy("nconst")
        .agg(*[feature.alias(name) for name, feature in features.items()])
    )
    age = F.col("age_at_debut")
    age_label = F.when(~is_held_out("nconst"), years_between("birthyear", "debut"))
    people = save(
        catalogue.people.select("nconst", "birthyear")
        .join(careers, "nconst")
        .withColumn("age_at_debut", age_label),
        low=F.zeroifnull(F.percentile(age, 0.25)),
        high=F.zeroifnull(F.percentile(age, 0.75)),
    )
    q1 = people.metrics["low"]
    q3 = people.metrics["high"]
    margin = _OUTLIER_FENCE * (q3 - q1)
    train_df = people.rows.where(age.between(q1 - margin, q3 + margin))
    estimate = F.round(
        F.col("debut") - fit_linear(train_df, list(features), "age_at_debut")
    )
    return people.rows.where(age.isNull()).select(
        "nconst", "birthyear", estimate.try_cast("int").alias("estimated_birthyear")
    )


def cluster_careers(
    catalogue: Catalogue, n_clusters: int = N_CAREER_TYPES
) -> DataFrame:
    """Return each actor's credit count, mean rating, debut, span and k-means ``career_type``.

    Only credits on titles with a year and a rating are used. Clusters are numbered in ascending
    order of their centroid's log credit count.
    """
    titles = filter_titles_with_year(catalogue.titles).join(
        get_non_null_ratings(catalogue.ratings), "tconst"
    )
    careers = save(
        lookup(get_acting_credits(catalogue.credits), titles, "tconst")
        .groupBy("nconst")
        .agg(
            F.count("*").alias("n_credits"),
            mean_rating(),
            F.min("startyear").alias("first_year"),
            years_between(F.min("startyear"), F.max("startyear")).alias("span_years"),
        )
    )
    if not careers.count:
        return careers.rows.withColumn("career_type", F.lit(0))
    features_df = with_feature_vector(
        careers.rows.withColumn("output", F.ln("n_credits")),
        ["output", "mean_rating", "first_year", "span_years"],
    )
    scaler = StandardScaler(inputCol="features", outputCol="scaled", withMean=True)
    scaled_df = scaler.fit(features_df).transform(features_df)
    # The default block solver fails when there are fewer distinct points than clusters.
    model = KMeans(
        k=n_clusters, featuresCol="scaled", seed=_SEED, tol=0.01, solver="row"
    ).fit(scaled_df)
    sort_keys = [
        (centroid[0], index) for index, centroid in enumerate(model.clusterCenters())
    ]
    cluster_to_type = F.lit(
        [sorted(sort_keys).index(sort_key) for sort_key in sort_keys]
    )
    career_type = F.get(cluster_to_type, "prediction").alias("career_type")
    return model.transform(scaled_df).select(*careers.rows.columns, career_type)


@query
def estimate_birth_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing birth years from careers so that fewer people fall in the default cohort."""
    return estimate_births(DataFolder(spark, data_dir))


@query
def cluster_actor_careers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster actors into eight career types by credit count, ratings, debut and career length."""
    return cluster_careers(DataFolder(spark, data_dir))
