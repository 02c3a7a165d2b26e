"""DuckDB reference SQL for the data quality checks."""

from cinelake.plans.basics.sql import ACTING_CREDITS, CAST_MEMBERS, CREDIT_COUNTS
from cinelake.plans.ingest.sql import field, parsed_lines_sql
from cinelake.sources.schemas import DATASETS, Dataset

COLUMN_AUDIT = " UNION ALL ".join(
    f"""SELECT '{dataset.name}' AS table_name, '{column.name}' AS column_name, {ordinal} AS ordinal,
               '{column.dataType.simpleString()}' AS data_type, count(*) AS n_rows,
               count(*) - count({column.name}) AS n_nulls,
               count(DISTINCT {column.name}) AS n_distinct
        FROM {dataset.name}"""
    for dataset in DATASETS
    for ordinal, column in enumerate(dataset.schema)
)


def _invalid_lines_sql(dataset: Dataset) -> str:
    malformed_cases = " ".join(
        f"WHEN {field(index)} IS NOT NULL AND {name} IS NULL THEN '{name}'"
        for index, name in enumerate(dataset.columns)
    )
    return f"""
    SELECT '{dataset.name}' AS dataset, file_name, line_no, reason,
           CASE WHEN reason = 'bad_value' THEN malformed END AS bad_column, raw_line
    FROM (SELECT *, CASE {malformed_cases} END AS malformed,
                 CASE WHEN is_blank THEN 'blank'
                      WHEN raw_line = header THEN 'header'
                      WHEN len(fields) <> {len(dataset.columns)} THEN 'field_count'
                      WHEN {dataset.id_column} IS NULL THEN 'missing_id'
                      WHEN malformed IS NOT NULL THEN 'bad_value'
                      WHEN row_number() OVER (PARTITION BY raw_line ORDER BY file_name, line_no) > 1
                      THEN 'repeat' END AS reason
          FROM ({parsed_lines_sql(dataset)}))
    WHERE reason IS NOT NULL
    """


INVALID_LINES = " UNION ALL ".join(map(_invalid_lines_sql, DATASETS))

DANGLING_IDS = """
WITH title_ids AS (
    SELECT 'title_ratings.tconst' AS source, tconst AS id FROM title_ratings
    UNION ALL SELECT 'title_principals.tconst', tconst FROM title_principals
    UNION ALL SELECT 'name_basics.knownfortitles', unnest(knownfortitles) FROM name_basics)
SELECT source, id AS missing_id, count(*) AS n_references
FROM title_ids ANTI JOIN title_basics ON id = tconst WHERE id IS NOT NULL GROUP BY ALL
UNION ALL
SELECT 'title_principals.nconst', nconst, count(*)
FROM title_principals ANTI JOIN name_basics USING (nconst) WHERE nconst IS NOT NULL GROUP BY nconst
"""

YEAR_CONFLICTS = f"""
WITH roles AS (
    SELECT * FROM ({CAST_MEMBERS}) JOIN title_basics USING (tconst) JOIN name_basics USING (nconst))
SELECT 'ends_before_start' AS rule, NULL::VARCHAR AS nconst, tconst,
       startyear::BIGINT - endyear AS gap_years
FROM title_basics WHERE endyear < startyear
UNION ALL
SELECT 'dies_before_birth', nconst, NULL, birthyear::BIGINT - deathyear
FROM name_basics WHERE deathyear < birthyear
UNION ALL
SELECT 'acts_before_birth', nconst, tconst, birthyear::BIGINT - startyear
FROM roles WHERE startyear < birthyear
UNION ALL
SELECT 'acts_after_death', nconst, tconst, startyear::BIGINT - deathyear
FROM roles WHERE startyear > deathyear
"""

MISSING_PROFILES = f"""
SELECT a.nconst, count(*) AS n_credits,
       count(p.nconst) = 0 AS no_person, count(t.tconst) = 0 AS no_title,
       count(r.averagerating) = 0 AS no_rating, max(c.n_actors) = 1 AS no_costar
FROM ({ACTING_CREDITS}) a
JOIN (SELECT tconst, count(*) AS n_actors FROM ({CAST_MEMBERS}) GROUP BY tconst) c
     ON c.tconst = a.tconst
LEFT JOIN name_basics p ON p.nconst = a.nconst
LEFT JOIN title_basics t ON t.tconst = a.tconst
LEFT JOIN title_ratings r ON r.tconst = a.tconst
GROUP BY a.nconst HAVING no_person OR no_title OR no_rating OR no_costar
"""

# DuckDB's levenshtein counts bytes, so it is only a prefilter; the edit is checked per character.
DUPLICATE_PEOPLE = """
WITH named AS (
    SELECT nconst, birthyear, lower(trim(regexp_replace(primaryname, ' +', ' ', 'g'), ' ')) AS name
    FROM name_basics WHERE birthyear IS NOT NULL AND name <> ''),
near AS MATERIALIZED (
    SELECT a.nconst AS nconst_a, b.nconst AS nconst_b, birthyear, a.name AS x, b.name AS y
    FROM named a JOIN named b USING (birthyear)
    WHERE a.nconst < b.nconst AND abs(length(a.name) - length(b.name)) <= 1
      AND levenshtein(a.name, b.name) <= 4)
SELECT nconst_a, nconst_b, birthyear, (x <> y)::INTEGER AS edits FROM near
WHERE list_bool_or(list_transform(
    range(greatest(length(x), length(y))),
    lambda i: left(x, i) = left(y, i) AND (substr(x, i + 2) = substr(y, i + 2)
              OR substr(x, i + 2) = substr(y, i + 1) OR substr(x, i + 1) = substr(y, i + 2))))
"""

MERGED_IDENTITIES = f"""
WITH RECURSIVE alike AS MATERIALIZED (
    SELECT unnest([nconst_a, nconst_b]) AS one, unnest([nconst_b, nconst_a]) AS other
    FROM ({DUPLICATE_PEOPLE})),
chained(nconst, one) AS (
    SELECT one, one FROM alike UNION SELECT nconst, other FROM chained JOIN alike USING (one))
SELECT nconst, kept_id, count(*) OVER same AS n_entries,
       coalesce(sum(n_credits) OVER same, 0)::BIGINT AS merged_credits
FROM (SELECT nconst, min(one) AS kept_id FROM chained GROUP BY nconst)
LEFT JOIN ({CREDIT_COUNTS}) USING (nconst) WINDOW same AS (PARTITION BY kept_id)
"""
