"""DuckDB reference queries for each streaming job's output after all input is processed."""

from cinelake.plans.basics.sql import CREDIT_FACTS
from cinelake.plans.ingest.sql import parsed_lines_sql
from cinelake.plans.insights.sql import UTC_READINGS
from cinelake.plans.reports.sql import COSTAR_PAIR_COUNTS, TOP_ACTORS
from cinelake.sources.schemas import CREDITS

CREDITS_WITH_FILE = f"""
SELECT {", ".join(CREDITS.columns)}, file_name FROM ({parsed_lines_sql(CREDITS)}) WHERE NOT is_blank
"""

NAMED_TOP_ACTORS = f"""
SELECT pos, nconst, primaryname, n_credits
FROM ({TOP_ACTORS}) LEFT JOIN name_basics USING (nconst) ORDER BY pos
"""

ACTOR_TOTALS = f"""
SELECT nconst, count(*) AS n_credits, min(start_year) AS first_year, max(end_year) AS last_year,
       avg(averagerating) AS mean_rating
FROM ({CREDIT_FACTS}) GROUP BY nconst
"""

COSTAR_LINKS = f"""
SELECT nconst AS nconst_a, costar AS nconst_b, n_titles
FROM ({COSTAR_PAIR_COUNTS}) WHERE nconst < costar
"""

CURRENT_RATINGS = f"""
WITH latest AS (
    SELECT tconst, averagerating, numvotes, observed_at, update_id
    FROM ({UTC_READINGS}) WHERE averagerating IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY tconst ORDER BY observed_at DESC, update_id DESC) = 1)
SELECT * FROM latest
UNION ALL
SELECT *, NULL, NULL FROM title_ratings ANTI JOIN latest USING (tconst)
"""

CURRENT_BEST_TITLES = f"""
SELECT startyear, tconst, primarytitle, averagerating
FROM title_basics JOIN ({CURRENT_RATINGS}) USING (tconst)
WHERE startyear IS NOT NULL AND primarytitle IS NOT NULL AND averagerating IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY startyear ORDER BY averagerating DESC, tconst) = 1
"""

_READINGS_WITH_LATE_FLAG = f"""
SELECT *, received_at > observed_at + INTERVAL 24 HOUR AS is_late FROM ({UTC_READINGS})
"""

DAILY_ACTIVITY = f"""
SELECT observed_at::DATE AS observed_day, titletype, count(*) FILTER (NOT is_late) AS n_on_time,
       count(*) FILTER (is_late) AS n_late, avg(averagerating) FILTER (NOT is_late) AS mean_rating
FROM ({_READINGS_WITH_LATE_FLAG}) LEFT JOIN title_basics USING (tconst) GROUP BY ALL
"""

RATING_JUMPS = f"""
SELECT update_id, tconst, observed_at,
       lag(averagerating) OVER (PARTITION BY tconst ORDER BY observed_at) AS previous_rating,
       averagerating
FROM (SELECT * FROM ({_READINGS_WITH_LATE_FLAG}) WHERE averagerating IS NOT NULL AND NOT is_late
      QUALIFY update_id = max(update_id) OVER (PARTITION BY tconst, observed_at))
QUALIFY abs(averagerating - previous_rating) >= 0.5
"""
