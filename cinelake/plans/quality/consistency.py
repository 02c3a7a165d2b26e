"""Consistency checks across the four tables, and diagnostics for missing actor profiles."""

from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.functions.years import years_between
from cinelake.operators.joins import lookup
from cinelake.plans.basics.credits import get_acting_credits, with_release_year
from cinelake.plans.basics.titles import get_non_null_ratings
from cinelake.registry import query
from cinelake.sources.catalogue import Catalogue, DataFolder


def find_dangling_ids(catalogue: Catalogue) -> DataFrame:
    """Find foreign keys missing from their target table, with ``n_references`` per ``source``."""

    def find_missing_ids(
        target_ids: DataFrame, sources: dict[str, DataFrame]
    ) -> DataFrame:
        references = [
            ids.toDF("missing_id").withColumn("source", F.lit(source))
            for source, ids in sources.items()
        ]
        return (
            reduce(DataFrame.unionByName, references)
            .where(F.col("missing_id").isNotNull())
            .groupBy("source", "missing_id")
            .agg(F.count("*").alias("n_references"))
            .join(target_ids.toDF("missing_id"), "missing_id", "left_anti")
        )

    missing_titles = find_missing_ids(
        catalogue.titles.select("tconst"),
        {
            "title_ratings.tconst": catalogue.ratings.select("tconst"),
            "title_principals.tconst": catalogue.credits.select("tconst"),
            "name_basics.knownfortitles": catalogue.people.select(
                F.explode("knownfortitles")
            ),
        },
    )
    missing_people = find_missing_ids(
        catalogue.people.select("nconst"),
        {"title_principals.nconst": catalogue.credits.select("nconst")},
    )
    return missing_titles.unionByName(missing_people).select(
        "source", "missing_id", "n_references"
    )


def find_year_conflicts(catalogue: Catalogue) -> DataFrame:
    """Find titles, people and roles whose years are out of order, with ``gap_years``."""

    def build_rule(name: str, earlier_col: str, later_col: str) -> Column:
        gap = years_between(later_col, earlier_col)
        return F.struct(F.lit(name).alias("rule"), gap.alias("gap_years"))

    def find_violations(df: DataFrame, id_cols: list[str], *rules: Column) -> DataFrame:
        return df.select(*id_cols, F.inline(F.array(*rules))).where(
            F.col("gap_years") > 0
        )

    lifespans = catalogue.people.where(F.coalesce("birthyear", "deathyear").isNotNull())
    credits_with_year = with_release_year(
        get_acting_credits(catalogue.credits), catalogue.titles
    )
    role_violations = find_violations(
        lookup(credits_with_year, lifespans, "nconst"),
        ["nconst", "tconst"],
        build_rule("acts_before_birth", "birthyear", "startyear"),
        build_rule("acts_after_death", "startyear", "deathyear"),
    )
    person_violations = find_violations(
        lifespans, ["nconst"], build_rule("dies_before_birth", "birthyear", "deathyear")
    )
    title_violations = find_violations(
        catalogue.titles,
        ["tconst"],
        build_rule("ends_before_start", "startyear", "endyear"),
    )
    return (
        role_violations.distinct()
        .unionByName(person_violations, allowMissingColumns=True)
        .unionByName(title_violations, allowMissingColumns=True)
        .select("rule", "nconst", "tconst", "gap_years")
    )


def explain_missing_profiles(catalogue: Catalogue) -> DataFrame:
    """Return actors without a profile, flagging which of the four requirements they fail."""
    acting_credits = get_acting_credits(catalogue.credits)
    sources = [
        acting_credits,
        catalogue.titles.select("tconst", F.lit(True).alias("is_listed")),
        get_non_null_ratings(catalogue.ratings),
    ]
    title_flags = (
        reduce(partial(DataFrame.unionByName, allowMissingColumns=True), sources)
        .groupBy("tconst")
        .agg(
            (F.count("is_listed") > 0).alias("title"),
            (F.count("averagerating") > 0).alias("rating"),
            (F.min("nconst") < F.max("nconst")).alias("costar"),
        )
    )
    missing_flags = {
        f"no_{name}": F.count_if(name) == 0 for name in ("title", "rating", "costar")
    }
    actors = (
        lookup(acting_credits, title_flags, "tconst", "left")
        .groupBy("nconst")
        .agg(
            F.count("*").alias("n_credits"),
            *[expr.alias(flag) for flag, expr in missing_flags.items()],
        )
        .join(
            catalogue.people.select("nconst", F.lit(True).alias("is_known")),
            "nconst",
            "left",
        )
        .select(
            "nconst",
            "n_credits",
            F.isnull("is_known").alias("no_person"),
            *missing_flags,
        )
    )
    return actors.where(F.greatest("no_person", *missing_flags))


@query
def dangling_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report referenced title and person ids that are missing from the catalogue, so joins drop them."""
    return find_dangling_ids(DataFolder(spark, data_dir))


@query
def chronology_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report conflicting years in titles, people and roles, which distort career statistics."""
    return find_year_conflicts(DataFolder(spark, data_dir))


@query
def actors_without_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the actors excluded by the profile job and the data that each is missing."""
    return explain_missing_profiles(DataFolder(spark, data_dir))
