"""Small catalogues for tests. All names, ids and malformed lines are synthetic."""

import gzip
import random
from datetime import UTC, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cinelake.sources.schemas import DATASETS, DUMP_LINES, READINGS, Dataset

SCHEMAS = {
    **{dataset.name: dataset.schema for dataset in DATASETS},
    **{dataset.archive_name: DUMP_LINES for dataset in DATASETS},
    "rating_updates": READINGS,
}
FEED_START = datetime(2021, 3, 1, tzinfo=UTC)

_NAMES = [
    *["Ann Lee", "ann  lee ", "Anne Lee", "Ann Le", "Bnn Lee", "nAn Lee"],
    *["Zoë", "Zoe", "Zoe\u0308", "Ærø 🎬", "ærø 🎥", "ærø"],
    *['"Open', "a,(b)\\", "null", "x" * 300, "x" * 299, "a", "", " ", None],
]
_YEARS = [
    None,
    None,
    -15,
    0,
    7,
    1905,
    1960,
    1961,
    1965,
    1994,
    1995,
    1999,
    2000,
    2014,
    2015,
    2025,
]
_GENRES = ["Drama", "drama", "Comedy", "Comedy ", "Épique", "Noir", "", None]
_CATEGORIES = ["actor", "actress", "self", "director"] * 4 + [
    "writer",
    "Actor",
    "self ",
    None,
]
_RATINGS = [None, *map(Decimal, ["1.0", "6.4", "6.9", "7.0", "7.0", "7.5", "10.0"])]
_CHARACTERS = [
    *[
        '["Hero"]',
        ' [ " HERO " , "Ève" ] ',
        r'["\u00c8ve","a \"b\""]',
        '["", " "]',
        "[]",
        None,
    ],
    *[
        '["Hero"',
        "['Hero']",
        '["Hero",1]',
        '["Hero",null]',
        '["Hero"] x',
        '["Hero",]',
        '"Hero"',
    ],
    '["' + "long\\n" * 20_000 + '"]',
]
_MALFORMED_FIELDS = [
    *["", "\\N", " \\N", "abc", " 12 ", "+7", "-0", "007"],
    *["19.5", "7.25", "-7.25", ".5", "5.", "."],
    *[
        "6,4",
        "1e3",
        "2147483648",
        "99999999999.9",
        "١٢",
        "12\x0b",
        "12\u2028",
        "TRUE",
        " 0",
        "yes",
    ],
    *['"open', "a,\\N,,b", ","],
]


def to_arrow_table(rows: list[tuple], schema: StructType) -> pa.Table:
    """Convert rows to an Arrow table, filling missing trailing columns with null."""
    records = [dict(zip(schema.names, row)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(
    spark: SparkSession, rows: list[tuple], schema: StructType | str
) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(to_arrow_table(rows, schema), schema)


def write_tables(folder: Path, **tables: list[tuple]) -> str:
    """Write all tables to ``folder`` as Parquet. Omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            to_arrow_table(tables.get(name, []), schema), folder / f"{name}.parquet"
        )
    return str(folder)


def write_gzip(path: Path, lines: list[str]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(gzip.compress("".join(f"{line}\n" for line in lines).encode()))


def make_credits(casts: dict[str, list[str]], category: str = "actor") -> list[tuple]:
    return [
        (title, 1, person, category) for title, cast in casts.items() for person in cast
    ]


def with_duplicate_credits(credits: DataFrame) -> DataFrame:
    """Append 513 duplicates of one acting credit, leaving cast membership unchanged."""
    duplicate = (
        credits.where("category = 'actor' AND nconst IS NOT NULL")
        .orderBy("tconst")
        .first()
    )
    return credits.union(
        make_df(credits.sparkSession, [duplicate] * 513, credits.schema)
    )


def make_reading(
    update_id: int, title: str, rating: str | None, hour: float, delay: float = 0
) -> tuple:
    """Build a reading observed ``hour`` hours into the feed and received ``delay`` hours later."""
    observed_at = FEED_START + timedelta(hours=hour)
    received_at = observed_at + timedelta(hours=delay)
    return update_id, title, rating and Decimal(rating), 5, observed_at, received_at


def make_edge_case_tables(seed: int = 5) -> dict[str, list[tuple]]:
    """Build a catalogue with many nulls, ties, duplicates, dangling ids and malformed lines."""
    rng = random.Random(seed)
    title_ids = [f"tt{number}" for number in range(150)]
    person_ids = [f"nm{number}" for number in range(90)]
    snapshot = _make_edition(rng, title_ids[:130], person_ids[:80])
    next_snapshot = _make_edition(rng, title_ids[110:], person_ids[50:])
    snapshot["title_basics"] += [
        (
            "tt900",
            "movie",
            "Two\r\nlines",
            None,
            None,
            2**31 - 1,
            -(2**31),
            -1,
            ["Noir"],
        ),
        (
            "tt901",
            "movie",
            "First",
            None,
            None,
            -(2**31),
            2**31 - 1,
            2**31 - 1,
            ["Noir"],
        ),
    ]
    snapshot["title_ratings"] += [
        ("tt900", Decimal("999999999.9"), 2**31 - 1),
        ("tt901", Decimal("-0.1")),
    ]
    snapshot["name_basics"] += [
        ("nm900", "Two\nlines", -(2**31), 2**31 - 1),
        ("nm901", "Solo", 1970),
    ]
    snapshot["title_principals"] += make_credits(
        {
            "tt900": ["nm900", "nm902"],
            "tt901": ["nm900", "nm1"],
            "tt902": ["nm901"] * 600,
            "tt20": person_ids[:3] + person_ids[15:45] * 21,
        }
    )
    dumps = {
        dataset.archive_name: _make_dump(rng, dataset, next_snapshot[dataset.name])
        for dataset in DATASETS
    }
    return {**snapshot, **dumps, "rating_updates": _make_feed(rng, title_ids)}


def _make_edition(
    rng: random.Random, titles: list[str], people: list[str]
) -> dict[str, list[tuple]]:
    choice = rng.choice

    def random_list(values: list) -> list | None:
        return choice([None, *(rng.choices(values, k=length) for length in range(5))])

    def make_title(tconst: str) -> tuple:
        title_type = choice(["movie", "tvSeries", None])
        is_adult = choice([True, False, None])
        names = rng.choices(_NAMES, k=2)
        years = rng.choices(_YEARS, k=2)
        return (
            tconst,
            title_type,
            *names,
            is_adult,
            *years,
            choice([None, 0, 90]),
            random_list(_GENRES),
        )

    def make_person(nconst: str) -> tuple:
        birth_year = choice([1960, choice(_YEARS)])
        professions = random_list(["actor", None])
        known_for = random_list([*titles[:9], None])
        return (
            nconst,
            choice(_NAMES),
            birth_year,
            choice(_YEARS),
            professions,
            known_for,
        )

    def make_credit(tconst: str) -> tuple:
        nconst = choice(
            [
                people[0],
                choice(people[:6]),
                choice(people[:20]),
                choice([*people, None]),
            ]
        )
        return (
            tconst,
            choice([None, 1, 2, 3]),
            nconst,
            choice(_CATEGORIES),
            None,
            choice(_CHARACTERS),
        )

    credits = [
        make_credit(tconst)
        for tconst in titles
        for _ in range(choice([0, 1, 3, 8, 14]))
    ]
    return {
        "title_basics": [make_title(tconst) for tconst in titles[5:]],
        "title_ratings": [
            (tconst, choice(_RATINGS), choice([None, 0, 1, 100, 5000]))
            for tconst in titles[:-15]
        ],
        "title_principals": credits + rng.choices(credits, k=40),
        "name_basics": [make_person(nconst) for nconst in people[:-8]],
    }


def _make_dump(rng: random.Random, dataset: Dataset, rows: list[tuple]) -> list[tuple]:
    def format_field(value) -> str:
        if isinstance(value, list):
            return ",".join(map(format_field, value))
        return "\\N" if value is None else str(value)

    header = "\t".join(dataset.columns)
    valid = [list(map(format_field, row)) for row in rows]
    bad_value_rows = [
        [rng.choice(valid)[0]] + [text] * (len(valid[0]) - 1)
        for text in _MALFORMED_FIELDS
    ]
    bad_structure_rows = [
        valid[0][:2],
        [*valid[1], "extra"],
        ["", *valid[2][1:]],
        ["\\N", *valid[3][1:]],
    ]
    lines = [
        "\t".join(fields)
        for fields in valid + valid[:9] + bad_value_rows + bad_structure_rows
    ]
    lines += ["", " \t ", "\x0b", *[header] * 6]
    rng.shuffle(lines)
    # File names that sort differently once ".gz" is added; one file's first line is blank.
    first_lines = {"a.tsv": header, "a.tsv-2": header, "b.gz": ""}
    files = {
        name: [first, *lines[n::3]]
        for n, (name, first) in enumerate(first_lines.items())
    }
    files["header_only"] = [header]
    return [
        (name, 2 * n + 3, line)
        for name, text in files.items()
        for n, line in enumerate(text)
    ]


def _make_feed(rng: random.Random, titles: list[str]) -> list[tuple]:
    readings = [
        make_reading(
            update_id,
            rng.choice([titles[7], rng.choice(titles[:12]), rng.choice(titles)]),
            rng.choice(_RATINGS),
            hour=rng.choice([0, 336, 504]) + 6 * rng.randrange(-1, 28),
            delay=rng.choice([-1, 0, 0, 0, 5, 23, 24, 24.001, 240]),
        )
        for update_id in range(400)
    ]
    return [
        *readings,
        *rng.choices(readings, k=50),
        make_reading(400, titles[0], None, hour=2000),
    ]
