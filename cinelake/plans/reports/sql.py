"""DuckDB SQL equivalents of the ranking, profile and report line queries."""

from cinelake.plans.basics.sql import (
    ACTING_CREDITS,
    AGES,
    COHORTS,
    CREDIT_COUNTS,
    CREDITS_WITH_RATING,
    CREDITS_WITH_YEARS,
    GENRE_MENTIONS,
    RATED_TITLES,
)

GENRE_COUNTS = (
    f"SELECT decade, genre, count(*) AS n_titles FROM ({GENRE_MENTIONS}) GROUP BY ALL"
)

TOP_GENRE_PER_DECADE = f"""
SELECT * FROM ({GENRE_COUNTS})
QUALIFY row_number() OVER (PARTITION BY decade ORDER BY n_titles DESC, genre NULLS LAST) = 1
ORDER BY decade DESC
"""

BEST_TITLE_PER_YEAR = f"""
SELECT startyear, tconst, primarytitle, averagerating FROM ({RATED_TITLES})
QUALIFY row_number() OVER (PARTITION BY startyear ORDER BY averagerating DESC, tconst) = 1
ORDER BY startyear DESC
"""

SORTED_CREDIT_COUNTS = (
    f"SELECT * FROM ({CREDIT_COUNTS}) ORDER BY n_credits DESC, nconst"
)

CREDIT_RANKING = f"""
SELECT *, row_number() OVER (ORDER BY n_credits DESC, nconst) AS pos
FROM ({CREDIT_COUNTS}) ORDER BY pos
"""

TOP_ACTORS = f"SELECT pos, nconst, n_credits FROM ({CREDIT_RANKING}) WHERE pos <= 10 ORDER BY pos"

_PAIRINGS = f"""
SELECT tconst, own.nconst, other.nconst AS costar
FROM ({ACTING_CREDITS}) own JOIN ({ACTING_CREDITS}) other USING (tconst)
WHERE own.nconst <> other.nconst
"""

COSTAR_PAIRS = f"SELECT nconst, costar FROM ({_PAIRINGS})"

COSTAR_PAIR_COUNTS = f"""
SELECT nconst, costar, count(*) AS n_pairings, count(DISTINCT tconst) AS n_titles
FROM ({_PAIRINGS}) GROUP BY ALL
"""

COSTAR_LISTS = f"""
SELECT nconst, list(costar ORDER BY costar) AS costars FROM ({_PAIRINGS}) GROUP BY nconst
"""

COSTAR_PAGES = f"""
SELECT nconst, (place - 1) // 1000 + 1 AS page, list(costar ORDER BY costar) AS costars
FROM (SELECT *, row_number() OVER (PARTITION BY nconst ORDER BY costar) AS place FROM ({_PAIRINGS}))
GROUP BY nconst, page
"""

ACTIVITY_SPANS = f"""
SELECT nconst, min(start_year) AS first_year, max(end_year) AS last_year
FROM ({CREDITS_WITH_YEARS}) GROUP BY nconst
"""

MEAN_RATINGS = f"""
SELECT nconst, count(*) AS n_rated, sum(averagerating * 10)::DOUBLE / (10 * count(*)) AS mean_rating
FROM ({CREDITS_WITH_RATING}) GROUP BY nconst
"""

TOP_TITLES = f"""
SELECT nconst, row_number() OVER (PARTITION BY nconst ORDER BY averagerating DESC, tconst) AS pos,
       tconst, averagerating
FROM ({CREDITS_WITH_RATING}) QUALIFY pos <= 10
"""

COHORT_MEMBERS = f"SELECT * FROM ({COHORTS}) JOIN ({CREDIT_COUNTS}) USING (nconst)"

COHORT_LEADERS = f"""
SELECT cohort, row_number() OVER (PARTITION BY cohort ORDER BY n_credits DESC, nconst) AS pos,
       nconst, primaryname, n_credits
FROM ({COHORT_MEMBERS}) QUALIFY pos <= 10
"""

SUMMARIES = f"""
SELECT nconst, primaryname, age, n_credits, first_year, last_year, mean_rating
FROM ({AGES})
JOIN ({CREDIT_COUNTS}) USING (nconst)
JOIN ({ACTIVITY_SPANS}) USING (nconst)
JOIN ({MEAN_RATINGS}) USING (nconst)
"""

PROFILES = f"""
SELECT summary.*, hits, generation, costars
FROM ({SUMMARIES}) summary
JOIN (SELECT nconst, list(struct_pack(tconst, averagerating) ORDER BY pos) AS hits
      FROM ({TOP_TITLES}) GROUP BY nconst) USING (nconst)
JOIN ({COSTAR_LISTS}) USING (nconst)
JOIN (SELECT nconst, cohort FROM ({COHORTS})) USING (nconst)
JOIN (SELECT cohort, list(struct_pack(primaryname, n_credits) ORDER BY pos) AS generation
      FROM ({COHORT_LEADERS}) GROUP BY cohort) USING (cohort)
"""

HITS_TEXTS = f"""
SELECT nconst,
       'Top 10 Titles: '
       || string_agg('(' || tconst || ',' || averagerating || ')', '' ORDER BY pos) AS text
FROM ({TOP_TITLES}) GROUP BY nconst
"""

GENERATION_TEXTS = f"""
SELECT nconst, cohort, generation FROM ({COHORTS})
JOIN (SELECT cohort,
             'Top 10 Decade: ' || string_agg(
                 '(' || coalesce(primaryname, 'null') || ',' || n_credits || ')', '' ORDER BY pos
             ) AS generation
      FROM ({COHORT_LEADERS}) GROUP BY cohort) USING (cohort)
"""

_PRINTED_MEANS = f"""
SELECT nconst, (sign(total) * ((2000 * abs(total) + n) // (2 * n)))::BIGINT * 0.0001 AS mean
FROM (SELECT nconst, sum(averagerating * 10)::HUGEINT AS total, count(*) AS n
      FROM ({CREDITS_WITH_RATING}) GROUP BY nconst)
"""

PROFILE_LINES = f"""
SELECT nconst, translate(
           printf('(%s,(((((((%s,%s),%d),(%d,%d)),%s),%s),%s),[%s]))',
                  nconst, coalesce(primaryname, 'null'), coalesce(age::VARCHAR, 'null'), n_credits,
                  first_year, last_year, mean::VARCHAR, text, generation,
                  array_to_string(costars, ', ')),
           chr(10) || chr(13), '  ') AS line
FROM ({SUMMARIES})
JOIN ({_PRINTED_MEANS}) USING (nconst)
JOIN ({HITS_TEXTS}) USING (nconst)
JOIN ({GENERATION_TEXTS}) USING (nconst)
JOIN ({COSTAR_LISTS}) USING (nconst)
"""

RANKING_LINES = f"""
SELECT 1 AS section, row_number() OVER (ORDER BY decade DESC) AS pos,
       'top_genre_per_decade' AS report, decade::VARCHAR AS subject,
       '(' || decade || ',(' || coalesce(genre, 'null') || ',' || n_titles || '))' AS line
FROM ({TOP_GENRE_PER_DECADE})
UNION ALL
SELECT 2, row_number() OVER (ORDER BY startyear DESC), 'best_title_per_year', startyear::VARCHAR,
       '(' || startyear || ',(' || primarytitle || ',' || averagerating || '))'
FROM ({BEST_TITLE_PER_YEAR})
UNION ALL
SELECT 3, pos, 'top_actors', nconst, '(' || nconst || ',' || n_credits || ')' FROM ({TOP_ACTORS})
"""

RANKINGS_REPORT = (
    f"SELECT section, pos, line FROM ({RANKING_LINES}) ORDER BY section, pos"
)

WRITTEN_RANKING_LINES = f"""
SELECT translate(line, chr(10) || chr(13), '  ') AS line FROM ({RANKING_LINES})
"""
