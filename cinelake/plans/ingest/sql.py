"""DuckDB SQL for parsing dumps into typed columns and for the expected ingest results."""

from cinelake.plans.basics.sql import DECADE
from cinelake.plans.reports.sql import PROFILE_LINES, RANKING_LINES
from cinelake.sources.schemas import CREDITS, DATASETS, PEOPLE, RATINGS, TITLES, Dataset

_CAST_TEMPLATES = {
    "string": "{0}",
    "array<string>": r"list_transform(string_split({0}, ','), lambda e: nullif(e, '\N'))",
    "int": r"TRY_CAST(regexp_extract({0}, '^ *([+-]?\d+) *$', 1) AS INTEGER)",
    "decimal(10,1)": (
        r"TRY_CAST(regexp_extract({0}, '^ *([+-]?(\d+\.?\d*|\.\d+)) *$', 1) AS DECIMAL(10,1))"
    ),
    "boolean": (
        "CASE WHEN lower(trim({0}, ' ')) IN ('1', 'true') THEN true "
        "WHEN lower(trim({0}, ' ')) IN ('0', 'false') THEN false END"
    ),
}


def field(index: int) -> str:
    """Return SQL for the raw field at a zero-based index, with missing values as NULL."""
    return rf"nullif(nullif(fields[{index + 1}], ''), '\N')"


def parsed_lines_sql(dataset: Dataset) -> str:
    """Return SQL for the non-header lines, with their ``header``, ``fields`` and typed columns."""
    typed_columns = ", ".join(
        f"{_CAST_TEMPLATES[column.dataType.simpleString()].format(field(index))} AS {column.name}"
        for index, column in enumerate(dataset.schema)
    )
    return f"""
    SELECT *, {typed_columns} FROM (
        SELECT *, string_split(raw_line, chr(9)) AS fields,
               trim(raw_line, ' ' || chr(9)) = '' AS is_blank,
               first_value(raw_line) OVER in_file AS header
        FROM {dataset.archive_name}
        WINDOW in_file AS (PARTITION BY file_name ORDER BY line_no)
        QUALIFY row_number() OVER in_file > 1)
    """


def latest_rows_sql(dataset: Dataset, condition: str = "true") -> str:
    """Return SQL for rows with an id that match ``condition``, keeping the latest if id is a key."""
    newest_first = "ORDER BY file_name DESC, line_no DESC"
    row_number = f"row_number() OVER (PARTITION BY {dataset.id_column} {newest_first})"
    return f"""
    SELECT {", ".join(dataset.columns)} FROM ({parsed_lines_sql(dataset)})
    WHERE NOT is_blank AND {dataset.id_column} IS NOT NULL AND {condition}
    {f"QUALIFY {row_number} = 1" if dataset.one_row_per_id else ""}
    """


def _loaded(dataset: Dataset) -> str:
    return f"SELECT {', '.join(dataset.columns)} FROM ({parsed_lines_sql(dataset)}) WHERE NOT is_blank"


LOADED_TITLES = _loaded(TITLES)
LOADED_RATINGS = _loaded(RATINGS)
LOADED_CREDITS = _loaded(CREDITS)
LOADED_PEOPLE = _loaded(PEOPLE)

LANDED_LINES = " UNION ALL ".join(
    f"SELECT '{dataset.name}' AS dataset, raw_line FROM ({parsed_lines_sql(dataset)})"
    for dataset in DATASETS
)

NUMBERED_CREDIT_LINES = """
SELECT file_name, row_number() OVER (PARTITION BY file_name ORDER BY line_no) AS line_no, raw_line
FROM title_principals_tsv
"""

_LOADED_TABLES = ", ".join(
    f"{dataset.table_name} AS ({_loaded(dataset)})" for dataset in DATASETS
)

LOADED_COLUMN_COUNTS = f"WITH {_LOADED_TABLES} " + " UNION ALL ".join(
    f"""SELECT '{dataset.table_name}' AS table_name, {ordinal} AS ordinal, '{name}' AS column_name,
               count(*) AS n_rows, count(*) - count({name}) AS n_nulls
        FROM {dataset.table_name}"""
    for dataset in DATASETS
    for ordinal, name in enumerate(dataset.columns)
)

LANDED_FILE_COUNTS = " UNION ALL ".join(
    f"""SELECT '{dataset.name}' AS table_name, file_name, count(*) AS n_rows,
               count(DISTINCT {dataset.id_column}) AS n_ids,
               {" + ".join(f"count(*) - count({name})" for name in dataset.columns)} AS n_nulls
        FROM ({parsed_lines_sql(dataset)}) WHERE NOT is_blank GROUP BY file_name"""
    for dataset in DATASETS
)

LOAD_RECONCILIATION = f"WITH {_LOADED_TABLES} " + " UNION ALL ".join(
    f"""SELECT *, n_only_landed + n_only_stored = 0 AS in_sync FROM (
        SELECT '{dataset.name}' AS dataset, '{stage}' AS stage,
            (SELECT count(*) FROM {landed}) AS n_landed,
            (SELECT count(*) FROM {stored}) AS n_stored,
            (SELECT count(*) FROM (FROM {landed} EXCEPT ALL FROM {stored})) AS n_only_landed,
            (SELECT count(*) FROM (FROM {stored} EXCEPT ALL FROM {landed})) AS n_only_stored)"""
    for dataset in DATASETS
    for landed in [dataset.table_name]
    for stage, stored in [("before", dataset.name), ("after", landed)]
)

REPORTS_FROM_DUMPS = f"""
WITH {", ".join(f"{dataset.name} AS ({latest_rows_sql(dataset)})" for dataset in DATASETS)}
SELECT report, subject, line FROM ({RANKING_LINES})
UNION ALL
SELECT 'actor_profile', nconst, line FROM ({PROFILE_LINES})
"""

ALL_TITLES = "SELECT * FROM title_basics"

ALL_PEOPLE = "SELECT * FROM name_basics"

FIRST_TITLES = "SELECT * FROM title_basics ORDER BY tconst LIMIT 10"

TITLES_WITH_DECADE = f"SELECT *, {DECADE} AS decade FROM title_basics"
