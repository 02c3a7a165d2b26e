"""DuckDB reference SQL for the exact analyses, written for clarity rather than scale."""

from cinelake.plans.basics.sql import (
    ACTING_CREDITS,
    CAST_MEMBERS,
    DECADE,
    DISTINCT_GENRES,
    TITLE_GENRES,
)
from cinelake.plans.reports.sql import COHORT_MEMBERS, TOP_TITLES

UTC_READINGS = """
SELECT DISTINCT * REPLACE (make_timestamp(epoch_us(observed_at)) AS observed_at,
                           make_timestamp(epoch_us(received_at)) AS received_at)
FROM rating_updates
"""

RATING_VERSIONS = f"""
WITH counted AS (
    SELECT * FROM ({UTC_READINGS}) WHERE averagerating IS NOT NULL
    QUALIFY update_id = max(update_id) OVER (PARTITION BY tconst, observed_at)),
marked AS (
    SELECT *, averagerating IS DISTINCT FROM
              lag(averagerating) OVER (PARTITION BY tconst ORDER BY observed_at) AS is_change
    FROM counted),
numbered AS (
    SELECT *, count(*) FILTER (is_change) OVER (PARTITION BY tconst ORDER BY observed_at) AS version
    FROM marked)
SELECT tconst, version, averagerating, min(observed_at) AS valid_from,
       lead(min(observed_at)) OVER (PARTITION BY tconst ORDER BY version) AS valid_to,
       count(*) AS n_readings
FROM numbered GROUP BY tconst, version, averagerating
"""

WEEKLY_BEST_TITLES = f"""
WITH readings AS ({UTC_READINGS}),
weeks AS (SELECT DISTINCT date_trunc('week', observed_at)::DATE AS week_start FROM readings),
latest AS (
    SELECT week_start, tconst, averagerating AS rating
    FROM weeks JOIN readings ON observed_at < week_start + 7 WHERE averagerating IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY week_start, tconst ORDER BY observed_at DESC, update_id DESC) = 1),
standings AS (
    SELECT week_start, startyear, tconst, primarytitle, coalesce(rating, averagerating) AS rating
    FROM (SELECT * FROM weeks, title_basics)
    LEFT JOIN latest USING (week_start, tconst) LEFT JOIN title_ratings USING (tconst))
SELECT week_start, startyear, tconst, primarytitle, rating AS averagerating FROM standings
WHERE startyear IS NOT NULL AND primarytitle IS NOT NULL AND rating IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY week_start, startyear ORDER BY rating DESC, tconst) = 1
"""

GENRE_CHARTS = f"""
WITH eligible AS (
    SELECT *, count(*) OVER () AS n, (sum(averagerating * 10) OVER ())::HUGEINT AS total
    FROM title_basics JOIN title_ratings USING (tconst)
    WHERE averagerating IS NOT NULL AND numvotes > 0),
entries AS (
    SELECT *, unnest({DISTINCT_GENRES}) AS genre,
           ((averagerating * 10)::HUGEINT * numvotes * n + 100 * total)
           / ((numvotes::HUGEINT + 100) * n * 10) AS score
    FROM eligible)
SELECT genre, row_number() OVER (PARTITION BY genre ORDER BY score DESC, tconst) AS pos,
       tconst, primarytitle, averagerating, numvotes, score
FROM entries QUALIFY pos <= 100
"""

RATING_CUBE = f"""
WITH titles AS (
    SELECT tconst, titletype, {DECADE} AS decade, averagerating, numvotes
    FROM title_basics LEFT JOIN title_ratings USING (tconst)),
entries AS (
    SELECT titles.*, genre, 0 AS all_genres FROM titles LEFT JOIN ({TITLE_GENRES}) USING (tconst)
    UNION ALL SELECT *, NULL, 1 FROM titles)
SELECT (2 * grouping(titletype, decade) + all_genres)::INTEGER AS level, titletype, decade, genre,
       count(*) AS n_titles, count(averagerating) AS n_rated, avg(averagerating) AS mean_rating,
       coalesce(sum(numvotes), 0)::BIGINT AS n_votes
FROM entries GROUP BY all_genres, genre, CUBE (titletype, decade)
"""

GENRE_TRENDS = f"""
WITH genres AS ({TITLE_GENRES}),
counts AS (SELECT startyear::BIGINT AS y, genre, count(*) AS n FROM genres GROUP BY ALL),
years AS (SELECT startyear::BIGINT AS y, count(DISTINCT tconst) AS n FROM genres GROUP BY ALL)
SELECT y::INTEGER AS startyear, genre, n AS n_titles,
       n / (SELECT n FROM years WHERE y = c.y) AS share,
       (SELECT sum(n) FROM counts WHERE genre = c.genre AND y BETWEEN c.y - 4 AND c.y)
       / (SELECT sum(n) FROM years WHERE y BETWEEN c.y - 4 AND c.y) AS share_5y,
       n - coalesce((SELECT n FROM counts WHERE genre = c.genre AND y = c.y - 1), 0)
           AS yearly_change
FROM counts c WHERE y IS NOT NULL
"""

GENRE_AFFINITIES = f"""
WITH genres AS (SELECT *, count(*) OVER (PARTITION BY genre) AS n FROM ({TITLE_GENRES}))
SELECT a.genre AS genre_a, b.genre AS genre_b, count(*) AS n_titles,
       count(*) * (SELECT count(DISTINCT tconst) FROM genres) / (a.n * b.n) AS lift,
       avg(averagerating) AS mean_rating
FROM genres a JOIN genres b USING (tconst) LEFT JOIN title_ratings USING (tconst)
WHERE a.genre < b.genre GROUP BY a.genre, b.genre, a.n, b.n
"""

CAST_SHEETS = """
WITH billed AS (
    SELECT tconst, nconst, category = 'director' AS directs, min(ordering) AS billing
    FROM title_principals
    WHERE nconst IS NOT NULL AND category IN ('actor', 'actress', 'self', 'director') GROUP BY ALL),
lists AS (
    SELECT tconst, directs,
           list(coalesce(primaryname, nconst) ORDER BY billing NULLS LAST, nconst) AS names
    FROM billed LEFT JOIN name_basics USING (nconst) GROUP BY tconst, directs)
SELECT tconst, primarytitle, startyear, averagerating, coalesce(actors.names, []) AS cast_names,
       coalesce(directors.names, []) AS director_names, coalesce(n, 0) AS n_credits
FROM title_basics
LEFT JOIN title_ratings USING (tconst)
LEFT JOIN (FROM lists WHERE NOT directs) actors USING (tconst)
LEFT JOIN (FROM lists WHERE directs) directors USING (tconst)
LEFT JOIN (SELECT tconst, count(*) AS n FROM title_principals GROUP BY tconst) USING (tconst)
"""

AGES_ON_RELEASE = f"""
SELECT decade, category, count(*) AS n_credits, avg(age) AS mean_age,
       quantile_cont(age, 0.25) AS p25_age, quantile_cont(age, 0.5) AS median_age,
       quantile_cont(age, 0.75) AS p75_age
FROM (SELECT {DECADE} AS decade, category, startyear::BIGINT - birthyear AS age
      FROM title_principals JOIN title_basics USING (tconst) JOIN name_basics USING (nconst))
WHERE category IN ('actor', 'actress', 'self') AND age >= 0 GROUP BY ALL
"""

RECURRING_ROLES = r"""
WITH lists AS (
    SELECT tconst, nconst, CASE WHEN json_valid(characters) THEN characters END::JSON AS roles
    FROM title_principals
    WHERE nconst IS NOT NULL AND category IN ('actor', 'actress')
      AND NOT regexp_matches(characters, ',\s*\]\s*$')),
roles AS (
    SELECT DISTINCT tconst, nconst, lower(trim(unnest(roles ->> '$[*]'), ' ')) AS character_name
    FROM lists WHERE list_distinct(json_type(roles, '$[*]')) = ['VARCHAR'])
SELECT nconst, character_name, count(*) AS n_titles,
       min(startyear) AS first_year, max(startyear) AS last_year
FROM roles LEFT JOIN title_basics USING (tconst)
WHERE character_name <> '' GROUP BY ALL HAVING count(*) >= 2
"""

ACTIVE_ACTORS = f"""
WITH careers AS (
    SELECT min(startyear) AS debut, max(startyear) AS exit, list(DISTINCT startyear) AS worked
    FROM ({ACTING_CREDITS}) JOIN title_basics USING (tconst) GROUP BY nconst)
SELECT startyear, count(debut) AS n_in_career,
       count(*) FILTER (list_contains(worked, startyear)) AS n_working,
       count(*) FILTER (debut = startyear) AS n_debuts,
       count(*) FILTER (exit = startyear) AS n_exits
FROM (SELECT DISTINCT startyear FROM title_basics WHERE startyear IS NOT NULL)
LEFT JOIN careers ON startyear BETWEEN debut AND exit GROUP BY startyear
"""

CAREER_TIMELINES = f"""
SELECT *, startyear::BIGINT - lag(startyear) OVER (PARTITION BY nconst ORDER BY startyear)
          AS years_since_last
FROM (SELECT DISTINCT nconst, startyear,
             count(*) OVER that_year AS n_credits, avg(averagerating) OVER that_year AS mean_rating,
             count(*) OVER so_far AS credits_so_far, avg(averagerating) OVER so_far AS mean_so_far
      FROM ({ACTING_CREDITS})
      JOIN title_basics USING (tconst) LEFT JOIN title_ratings USING (tconst)
      WHERE startyear IS NOT NULL
      WINDOW that_year AS (PARTITION BY nconst, startyear),
             so_far AS (PARTITION BY nconst ORDER BY startyear))
"""

CAREER_SPELLS = f"""
WITH runs AS (
    SELECT nconst, tconst, startyear, greatest(startyear, endyear) AS last_year,
           startyear::BIGINT - 1 - max(greatest(startyear, endyear)) OVER (
               PARTITION BY nconst ORDER BY startyear, tconst
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS gap
    FROM ({CAST_MEMBERS}) JOIN title_basics USING (tconst) WHERE startyear IS NOT NULL),
numbered AS (
    SELECT *, 1 + count(*) FILTER (gap > 0) OVER (PARTITION BY nconst ORDER BY startyear) AS spell
    FROM runs)
SELECT nconst, spell, min(startyear) AS from_year, max(last_year) AS to_year, count(*) AS n_titles,
       min(startyear)::BIGINT - 1 - lag(max(last_year)) OVER (PARTITION BY nconst ORDER BY spell)
           AS idle_years
FROM numbered GROUP BY nconst, spell
"""

GENRE_MIXES = f"""
SELECT nconst, count(*) AS n_genres, first(genre ORDER BY share DESC, genre) AS main_genre,
       max(share) AS main_share, sum(-share * log2(share)) AS entropy
FROM (SELECT nconst, genre, count(*) / sum(count(*)) OVER (PARTITION BY nconst) AS share
      FROM ({CAST_MEMBERS}) JOIN ({TITLE_GENRES}) USING (tconst) GROUP BY nconst, genre)
GROUP BY nconst
"""

COHORT_RANKS = f"""
SELECT nconst, cohort, n_credits, count(*) OVER peers AS cohort_size,
       rank() OVER (peers ORDER BY n_credits DESC) AS cohort_rank,
       (rank() OVER (peers ORDER BY n_credits) - 1) / count(*) OVER peers AS share_below,
       max(n_credits) OVER peers - n_credits AS behind_leader
FROM ({COHORT_MEMBERS}) WINDOW peers AS (PARTITION BY cohort)
"""

KNOWN_TITLES_VERSUS_HITS = f"""
WITH known AS (SELECT nconst, unnest(list_distinct(knownfortitles)) AS tconst FROM name_basics),
casts AS ({CAST_MEMBERS}),
hits AS ({TOP_TITLES})
SELECT nconst,
       (SELECT count(*) FROM known WHERE nconst = p.nconst) AS n_known,
       (SELECT count(*) FROM known SEMI JOIN casts USING (nconst, tconst)
        WHERE nconst = p.nconst) AS n_acted,
       (SELECT count(*) FROM known SEMI JOIN hits USING (nconst, tconst)
        WHERE nconst = p.nconst) AS n_hits,
       (SELECT arg_min(tconst, pos) FROM hits ANTI JOIN known USING (nconst, tconst)
        WHERE nconst = p.nconst) AS overlooked
FROM name_basics p SEMI JOIN casts USING (nconst)
"""

CLOSEST_COSTARS = f"""
WITH casts AS ({CAST_MEMBERS}),
together AS (
    SELECT a.nconst, b.nconst AS costar, count(*) AS n_titles, avg(averagerating) AS mean_rating
    FROM casts a JOIN casts b USING (tconst) LEFT JOIN title_ratings USING (tconst)
    WHERE a.nconst <> b.nconst GROUP BY ALL)
SELECT t.nconst, row_number() OVER (PARTITION BY t.nconst ORDER BY n_titles DESC, costar) AS pos,
       costar, primaryname AS costar_name, n_titles, mean_rating
FROM together t LEFT JOIN name_basics p ON p.nconst = costar QUALIFY pos <= 10
"""

PARTNERSHIPS = f"""
WITH casts AS ({CAST_MEMBERS}),
directing AS (
    SELECT DISTINCT tconst, nconst AS director, true AS is_joint
    FROM title_principals WHERE category = 'director'),
partners AS (
    SELECT director, nconst, count(*) AS n_titles FROM directing JOIN casts USING (tconst)
    WHERE director <> nconst GROUP BY ALL HAVING count(*) >= 3)
SELECT director, nconst AS actor, n_titles, avg(averagerating) FILTER (is_joint) AS mean_together,
       avg(averagerating) FILTER (is_joint IS NULL) AS mean_apart
FROM partners JOIN casts USING (nconst)
LEFT JOIN directing USING (tconst, director) LEFT JOIN title_ratings USING (tconst) GROUP BY ALL
"""

TRIOS = f"""
WITH casts AS ({CAST_MEMBERS})
SELECT a.nconst AS nconst_a, b.nconst AS nconst_b, c.nconst AS nconst_c, count(*) AS n_titles
FROM casts a JOIN casts b USING (tconst) JOIN casts c USING (tconst)
WHERE a.nconst < b.nconst AND b.nconst < c.nconst GROUP BY ALL HAVING count(*) >= 3
"""

RELATED_TITLES = f"""
WITH casts AS ({CAST_MEMBERS}),
duos AS MATERIALIZED (
    SELECT tconst, x.nconst AS a, y.nconst AS b
    FROM casts x JOIN casts y USING (tconst) WHERE x.nconst < y.nconst),
related AS (
    SELECT DISTINCT x.tconst, y.tconst AS related_tconst
    FROM duos x JOIN duos y USING (a, b) WHERE x.tconst <> y.tconst),
lists AS (SELECT tconst, list(nconst) AS people FROM casts GROUP BY tconst),
scored AS (
    SELECT r.*, len(list_intersect(x.people, y.people)) AS n_shared,
           n_shared / (len(x.people) + len(y.people) - n_shared) AS similarity
    FROM related r JOIN lists x ON x.tconst = r.tconst JOIN lists y ON y.tconst = r.related_tconst)
SELECT tconst,
       row_number() OVER (PARTITION BY tconst ORDER BY similarity DESC, related_tconst) AS pos,
       related_tconst, n_shared, similarity
FROM scored QUALIFY pos <= 10
"""
