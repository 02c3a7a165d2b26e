"""DuckDB reference SQL that fully recomputes the results of applying a later edition."""

from cinelake.plans.basics.sql import ACTING_CREDITS
from cinelake.plans.ingest.sql import latest_rows_sql
from cinelake.plans.reports.profiles import PROFILE_COLUMNS
from cinelake.plans.reports.sql import PROFILES, RANKING_LINES
from cinelake.sources.schemas import CREDITS, DATASETS, PEOPLE, RATINGS, TITLES, Dataset


def _accepted(dataset: Dataset) -> str:
    return latest_rows_sql(
        dataset, f"raw_line <> header AND len(fields) = {len(dataset.columns)}"
    )


def _revised_table_sql(dataset: Dataset) -> str:
    return f"""
    WITH accepted AS ({_accepted(dataset)})
    SELECT * FROM {dataset.name} ANTI JOIN accepted USING ({dataset.id_column})
    UNION ALL SELECT * FROM accepted
    """


MERGED_TITLES = f"""
WITH accepted AS ({_accepted(TITLES)})
SELECT a.*, CASE WHEN s.tconst IS NULL THEN 'inserted'
                 WHEN a IS DISTINCT FROM s THEN 'updated' ELSE 'unchanged' END AS action
FROM accepted a LEFT JOIN title_basics s ON a.tconst = s.tconst
UNION ALL
SELECT *, 'kept' FROM title_basics ANTI JOIN accepted USING (tconst)
"""

REPLACED_CREDITS = f"""
WITH accepted AS ({_accepted(CREDITS)})
SELECT *, 'dump' AS origin FROM accepted
UNION ALL
SELECT *, 'stored' FROM title_principals ANTI JOIN accepted USING (tconst)
"""

_AS_TEXT = "{0}::VARCHAR"
_LIST_AS_TEXT = r"""CASE WHEN {0} IS NOT NULL THEN
    coalesce(array_to_string(list_transform({0}, lambda e: coalesce(e, '\N')), ','), '') END"""
_PERSON_FIELDS = {
    "primaryname": _AS_TEXT,
    "birthyear": _AS_TEXT,
    "deathyear": _AS_TEXT,
    "primaryprofession": _LIST_AS_TEXT,
    "knownfortitles": _LIST_AS_TEXT,
}

PEOPLE_FIELD_CHANGES = f"WITH accepted AS ({_accepted(PEOPLE)}) " + " UNION ALL ".join(
    f"""SELECT a.nconst, '{name}' AS column_name, s.nconst IS NULL AS is_new,
               {template.format(f"s.{name}")} AS old_value, {template.format(f"a.{name}")} AS new_value
        FROM accepted a LEFT JOIN name_basics s ON a.nconst = s.nconst
        WHERE a.{name} IS DISTINCT FROM s.{name}"""
    for name, template in _PERSON_FIELDS.items()
)

REFRESHED_MEANS = f"""
SELECT nconst, avg(earlier.averagerating) AS old_mean, avg(later.averagerating) AS new_mean,
       count(later.averagerating) AS n_rated,
       bool_or(earlier.averagerating IS DISTINCT FROM later.averagerating) AS touched
FROM ({ACTING_CREDITS})
LEFT JOIN title_ratings earlier USING (tconst)
LEFT JOIN ({_revised_table_sql(RATINGS)}) later USING (tconst)
GROUP BY nconst HAVING old_mean IS NOT NULL OR new_mean IS NOT NULL
"""

_DIFFERING_COLUMNS = ", ".join(
    f"CASE WHEN earlier.{name} IS DISTINCT FROM later.{name} THEN '{name}' END"
    for name in PROFILE_COLUMNS
)


def _before_after_ctes(report_sql: str) -> str:
    return f"""
    WITH {", ".join(f"revised_{dataset.name} AS ({_revised_table_sql(dataset)})" for dataset in DATASETS)},
    earlier AS ({report_sql}),
    later AS (
        WITH {", ".join(f"{dataset.name} AS (FROM revised_{dataset.name})" for dataset in DATASETS)}
        {report_sql})
    """


RANKING_CHANGES = f"""
{_before_after_ctes(RANKING_LINES)}
SELECT section, subject, earlier.pos AS old_pos, earlier.line AS old_line,
       later.pos AS new_pos, later.line AS new_line
FROM earlier FULL JOIN later USING (section, subject)
"""

PROFILE_CHANGES = f"""
{_before_after_ctes(PROFILES)}
SELECT coalesce(earlier.nconst, later.nconst) AS nconst,
       CASE WHEN earlier.nconst IS NULL THEN 'inserted' WHEN later.nconst IS NULL THEN 'deleted'
            WHEN earlier IS DISTINCT FROM later THEN 'updated' ELSE 'unchanged' END AS action,
       CASE WHEN action = 'updated' THEN concat_ws(',', {_DIFFERING_COLUMNS}) END
           AS changed_columns,
       later.n_credits, later.mean_rating
FROM earlier FULL JOIN later ON earlier.nconst = later.nconst
"""
