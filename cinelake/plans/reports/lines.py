"""Text formatting for the ranking and profile reports, and the jobs that produce them.

The output is meant to be human-readable. Values are not escaped, so downstream jobs should use the
typed results instead.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinelake.functions.text import (
    format_labelled_pairs,
    format_list,
    replace_line_breaks,
    pair_text,
    format_value,
)
from cinelake.plans.basics.credits import get_acting_credits, count_credits
from cinelake.plans.basics.people import describe_people
from cinelake.plans.basics.titles import get_rated_titles
from cinelake.plans.reports.profiles import (
    DEFAULT_RULES,
    ReportRules,
    build_profiles,
    get_cohort_members,
    collect_hits,
    with_cohort_leaders,
)
from cinelake.plans.reports.rankings import (
    DEFAULT_TOP_K,
    best_titles,
    top_actors_by_credits,
    count_genres,
    leading_genres,
)
from cinelake.registry import query
from cinelake.sources.catalogue import Catalogue, DataFolder
from cinelake.sources.folders import Folder
from cinelake.sources.schemas import CREDITS, RATINGS, TITLES
from cinelake.sources.scratch import create_scratch_folder
from cinelake.sources.warehouse import Warehouse

# Follows the person id in a profile line: a comma and the opening brackets of seven nested pairs.
_PROFILE_ID_DELIMITER = ",((((((("


def format_hits(k: int = DEFAULT_TOP_K) -> Column:
    """Format the ``hits`` column, e.g. ``Top 10 Titles: (tt1,8.5)(tt2,7.0)``."""
    return format_labelled_pairs(f"Top {k} Titles", "hits", "tconst", "averagerating")


def format_generation(k: int = DEFAULT_TOP_K) -> Column:
    """Format the ``generation`` column, e.g. ``Top 10 Decade: (Ann,3)(Bo,2)``."""
    return format_labelled_pairs(
        f"Top {k} Decade", "generation", "primaryname", "n_credits"
    )


def build_ranking_lines(
    catalogue: Catalogue, rules: ReportRules = DEFAULT_RULES
) -> DataFrame:
    """Return the three rankings as ``section``, ``pos``, ``report``, ``subject`` and ``line``."""

    def section_columns(
        section: int, report: str, subject_col: str, value: Column, sort_key: Column
    ) -> list[Column]:
        return [
            F.lit(section).alias("section"),
            sort_key.alias("order"),
            F.lit(report).alias("report"),
            format_value(subject_col).alias("subject"),
            pair_text(subject_col, value).alias("line"),
        ]

    def year_desc_key(year_col: str) -> Column:
        return -F.col(year_col).cast("bigint")

    genre_text = pair_text("genre", "n_titles")
    genre_lines = leading_genres(count_genres(catalogue.titles)).select(
        section_columns(
            1, "top_genre_per_decade", "decade", genre_text, year_desc_key("decade")
        )
    )
    title_text = pair_text("primarytitle", "averagerating")
    title_lines = best_titles(
        get_rated_titles(catalogue.titles, catalogue.ratings)
    ).select(
        section_columns(
            2,
            "best_title_per_year",
            "startyear",
            title_text,
            year_desc_key("startyear"),
        )
    )
    credit_counts = count_credits(
        get_acting_credits(catalogue.credits, rules.acting_categories)
    )
    actor_lines = top_actors_by_credits(credit_counts, rules.list_length).select(
        section_columns(3, "top_actors", "nconst", F.col("n_credits"), F.col("pos"))
    )
    # Window partitions stay small: a section has at most one line per calendar year.
    position = (
        F.row_number()
        .over(Window.partitionBy("section").orderBy("order"))
        .cast("bigint")
    )
    lines = genre_lines.unionByName(title_lines).unionByName(actor_lines)
    return lines.select("section", position.alias("pos"), "report", "subject", "line")


def profile_lines(
    catalogue: Catalogue, rules: ReportRules = DEFAULT_RULES
) -> DataFrame:
    """Return ``nconst`` and ``line`` per profile, rounding the mean half up to four decimals."""
    exact_mean = F.col("total_tenths").cast("decimal(19,0)") / (F.col("n_rated") * 10)
    fields = [
        pair_text("primaryname", "age"),
        F.col("n_credits"),
        pair_text("first_year", "last_year"),
        F.round(exact_mean, 4),
        format_hits(rules.list_length),
        format_generation(rules.list_length),
        format_list("costars"),
    ]
    line = replace_line_breaks(pair_text("nconst", reduce(pair_text, fields)))
    return build_profiles(catalogue, rules).select("nconst", line.alias("line"))


def write_lines(lines: DataFrame, output_dir: str, mode: str = "errorifexists") -> None:
    """Write the ``line`` column as UTF-8 text files. By default, ``output_dir`` must not exist."""
    lines.select("line").write.mode(mode).text(output_dir)


def write_profile_report(
    catalogue: Catalogue, output_dir: str, rules: ReportRules = DEFAULT_RULES
) -> DataFrame:
    """Write one line per profile to a new directory and read back ``nconst`` and ``line``."""
    if Folder(catalogue.credits.sparkSession, output_dir).exists():
        raise FileExistsError(f"{output_dir} already exists")
    lines = profile_lines(catalogue, rules)
    write_lines(lines, output_dir)
    person_id = F.substr(F.substring_index("value", _PROFILE_ID_DELIMITER, 1), F.lit(2))
    written_lines = lines.sparkSession.read.text(output_dir)
    return written_lines.select(person_id.alias("nconst"), F.col("value").alias("line"))


@query
def format_ranked_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each actor's ten highest-rated credits as a labelled string."""
    data = DataFolder(spark, data_dir)
    top_titles = collect_hits(get_acting_credits(data.credits), data.ratings)
    return top_titles.select("nconst", format_hits().alias("text"))


@query
def actor_generation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format the ten most-credited actors of each person's birth decade as a labelled string."""
    data = DataFolder(spark, data_dir)
    members = get_cohort_members(data.people, get_acting_credits(data.credits))
    people = with_cohort_leaders(describe_people(data.people), members)
    return people.select("nconst", "cohort", format_generation().alias("generation"))


@query
def format_report_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each actor's profile as a line of text without writing the report."""
    return profile_lines(DataFolder(spark, data_dir))


@query
def write_text_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the rankings as text files and read the lines back."""
    output_dir = f"{create_scratch_folder(spark, 'report').path}/rankings"
    lines = build_ranking_lines(DataFolder(spark, data_dir)).orderBy("section", "pos")
    write_lines(
        lines.withColumn("line", replace_line_breaks(F.col("line"))), output_dir
    )
    return spark.read.text(output_dir).withColumnRenamed("value", "line")


@query
def catalogue_rankings_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the rankings job: return the top genres, titles and actors as lines in report order."""
    warehouse = Warehouse.over(DataFolder(spark, data_dir), (TITLES, RATINGS, CREDITS))
    lines = build_ranking_lines(warehouse.catalogue())
    return lines.select("section", "pos", "line").orderBy("section", "pos")


@query
def actor_profile_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the profile job: write each actor's profile as a line of text and read the lines back."""
    warehouse = Warehouse.over(DataFolder(spark, data_dir))
    output_dir = f"{create_scratch_folder(spark, 'report').path}/profiles"
    return write_profile_report(warehouse.catalogue(), output_dir)
