"""DuckDB reference SQL for the base views, reused by the other packages' SQL."""

DECADE = "startyear - startyear % 10"
DISTINCT_GENRES = "coalesce(list_distinct(genres), [])"

TITLES_WITH_GENRES_AND_YEAR = """
SELECT * FROM title_basics WHERE genres IS NOT NULL AND startyear IS NOT NULL
"""

RATINGS_WITHOUT_VOTES = "SELECT tconst, averagerating FROM title_ratings"

TITLE_DECADES = (
    f"SELECT tconst, {DECADE} AS decade FROM title_basics WHERE startyear IS NOT NULL"
)

GENRE_MENTIONS = f"""
SELECT tconst, {DECADE} AS decade, unnest(genres) AS genre
FROM title_basics WHERE startyear IS NOT NULL
"""

TITLE_GENRES = (
    f"SELECT tconst, startyear, unnest({DISTINCT_GENRES}) AS genre FROM title_basics"
)

RUNNING_YEARS = """
SELECT tconst, coalesce(startyear, 2021) AS start_year, coalesce(endyear, 2021) AS end_year
FROM title_basics
"""

RATED_TITLES = """
SELECT tconst, startyear, primarytitle, averagerating
FROM title_basics JOIN title_ratings USING (tconst)
WHERE startyear IS NOT NULL AND primarytitle IS NOT NULL AND averagerating IS NOT NULL
"""

AGES_AND_COHORTS = """
SELECT nconst, primaryname,
       CASE WHEN birthyear IS NULL THEN 0
            ELSE TRY_CAST(coalesce(deathyear, 2021)::BIGINT - birthyear AS INTEGER) END AS age,
       coalesce(birthyear // 10, 190) AS cohort
FROM name_basics
"""

AGES = f"SELECT nconst, primaryname, age FROM ({AGES_AND_COHORTS})"

COHORTS = f"SELECT nconst, primaryname, cohort FROM ({AGES_AND_COHORTS})"

ACTING_CREDITS = """
SELECT tconst, nconst FROM title_principals
WHERE nconst IS NOT NULL AND category IN ('actor', 'actress', 'self')
"""

CAST_MEMBERS = f"SELECT DISTINCT tconst, nconst FROM ({ACTING_CREDITS})"

CREDIT_COUNTS = (
    f"SELECT nconst, count(*) AS n_credits FROM ({ACTING_CREDITS}) GROUP BY nconst"
)

CREDITS_WITH_YEARS = f"""
SELECT nconst, tconst, start_year, end_year
FROM ({ACTING_CREDITS}) JOIN ({RUNNING_YEARS}) USING (tconst)
"""

CREDITS_WITH_RATING = f"""
SELECT nconst, tconst, averagerating
FROM ({ACTING_CREDITS}) JOIN title_ratings USING (tconst) WHERE averagerating IS NOT NULL
"""

CREDIT_FACTS = f"""
SELECT nconst, tconst, start_year, end_year, averagerating
FROM ({ACTING_CREDITS})
LEFT JOIN ({RUNNING_YEARS}) USING (tconst)
LEFT JOIN title_ratings USING (tconst)
"""
