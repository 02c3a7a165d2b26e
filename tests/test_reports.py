"""Tests for the ranking and profile reports, using a catalogue small enough to verify by hand."""

from decimal import Decimal
from pathlib import Path

import pytest

from cinelake import cli
from cinelake.plans.basics.titles import get_rated_titles
from cinelake.plans.ingest import load
from cinelake.plans.quality.consistency import actors_without_profile
from cinelake.plans.quality.quarantine import QUARANTINE_TABLE
from cinelake.plans.reports import lines, profiles, rankings
from cinelake.plans.reports.profiles import ReportRules
from cinelake.sources.catalogue import DataFolder
from cinelake.sources.schemas import CREDITS, PEOPLE
from cinelake.sources.warehouse import Warehouse
from tests.catalogues import make_credits, write_gzip, write_tables
from tests.compare import physical_plan, collect_rows, sorted_rows

# Synthetic delivery; "|" stands for the tab delimiter.
SAMPLE_DUMPS = {
    "title_basics": [
        r"t1|movie|Alpha|Alpha|0|1994|\N|100|Drama,Crime",
        r't2|movie|Beta|"Beta|0|1994|\N|90|Drama',
        r"t3|tvSeries|Gamma|Gamma|0|1999|2003|45|Comedy,Crime",
        r"t4|tvSeries|Delta|Delta|1|2000|2002|abc|Comedy",
        r"t5|short|Epsilon|Epsilon|0|\N|\N|5|Drama",
        r"t6|movie|\N|Zeta|0|2000|\N|80|\N",
        r"t7|movie|Eta|Eta|0|2025|\N|\N|Action",
    ],
    "title_ratings": [
        *["t1|1.0|1", "t1|8.5|100", "t2|8.5|5", "t3|7.0|50", "t4|6.0|10", "t5|5.0|7"],
        *["t6|9.9|20", r"t7|\N|0", "t9|9.0|1"],
    ],
    "title_principals": [
        *["t1|1|n1|actor", "t1|2|n2|actress", "t1|3|n5|director"],
        *[
            "t2|1|n1|actor",
            "t2|2|n1|self",
            "t2|3|n2|actress",
            "t3|1|n2|actress",
            "t3|2|n3|self",
        ],
        *[
            "t4|1|n3|actor",
            r"t4|2|n7|\N",
            "t5|1|n4|actor",
            "t7|1|n6|actor",
            "t7|2|n9|actor",
        ],
    ],
    "name_basics": [
        *["n1|Ann|1960", "n2|Bo|1965|2010", r"n3|Cy|\N|1980", "n4|Di|1905|1990"],
        *["n5|Ed|1961", "n6|Flo|1990", "n7|Gil|1850"],
    ],
}
PROFILE_LINES = [
    "(n1,(((((((Ann,61),3),(1994,2021)),8.5000),Top 10 Titles: (t1,8.5)(t2,8.5)(t2,8.5)),"
    "Top 10 Decade: (Ann,3)(Bo,3)),[n2, n2, n2]))",
    "(n2,(((((((Bo,45),3),(1994,2021)),8.0000),Top 10 Titles: (t1,8.5)(t2,8.5)(t3,7.0)),"
    "Top 10 Decade: (Ann,3)(Bo,3)),[n1, n1, n1, n3]))",
    "(n3,(((((((Cy,0),2),(1999,2003)),6.5000),Top 10 Titles: (t3,7.0)(t4,6.0)),"
    "Top 10 Decade: (Cy,2)(Di,1)),[n2]))",
]


@pytest.fixture(scope="module")
def home(spark, tmp_path_factory) -> Path:
    """Ingest the sample delivery twice through the CLI and return the base directory."""
    home = tmp_path_factory.mktemp("home")
    for dataset, rows in SAMPLE_DUMPS.items():
        tsv_lines = ["header", *(row.replace("|", "\t") for row in rows)]
        write_gzip(home / "delivery" / dataset / "all.tsv.gz", tsv_lines)
    for _ in range(2):
        cli.main(
            [
                "ingest",
                *warehouse_args(home),
                f"--delivery={home}/delivery",
                f"--landing={home}/text",
            ]
        )
    return home


@pytest.fixture(scope="module")
def data_dir(home) -> str:
    for dataset in SAMPLE_DUMPS:
        (home / f"{dataset}.parquet").symlink_to(home / "tables" / f"{dataset}_parquet")
    return str(home)


def warehouse_args(base_dir: Path, database: str = "by_hand") -> list[str]:
    return [f"--warehouse={base_dir}/tables", f"--database={database}"]


def test_incomplete_delivery_does_not_overwrite_tables(spark, home, tmp_path):
    write_gzip(tmp_path / "title_basics" / "all.tsv.gz", ["header"])
    with pytest.raises(SystemExit, match="title_ratings"):
        cli.main(
            [
                "ingest",
                *warehouse_args(home),
                f"--delivery={tmp_path}",
                f"--landing={home}/text",
            ]
        )
    assert spark.table("by_hand.title_basics_parquet").count() == 7


def test_bucketed_titles_and_ratings_join_without_shuffle(
    spark, spark_settings, home, tmp_path
):
    path_args = [f"--delivery={home}/delivery", f"--landing={tmp_path}/text"]
    cli.main(
        ["ingest", *warehouse_args(tmp_path, "bucketed"), *path_args, "--buckets=3"]
    )
    catalogue = Warehouse(spark, "bucketed", f"{tmp_path}/tables").catalogue()
    with spark_settings({"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        rated_df = get_rated_titles(catalogue.titles, catalogue.ratings)
        assert "Exchange" not in physical_plan(rated_df)
        assert [title for title, *_ in sorted_rows(rated_df)] == [
            "t1",
            "t2",
            "t3",
            "t4",
        ]


def test_rankings_command_prints_three_sections_in_order(home, capsys):
    cli.main(["rankings", *warehouse_args(home)])
    assert capsys.readouterr().out.split() == [
        *["(2020,(Action,1))", "(2000,(Comedy,1))", "(1990,(Crime,2))"],
        *["(2000,(Delta,6.0))", "(1999,(Gamma,7.0))", "(1994,(Alpha,8.5))"],
        *["(n1,3)", "(n2,3)", "(n3,2)", "(n4,1)", "(n6,1)", "(n9,1)"],
    ]


def test_profiles_command_finds_tables_without_metastore(home, tmp_path):
    cli.main(
        ["profiles", *warehouse_args(home, "never_seen"), f"--output={tmp_path}/report"]
    )
    output_lines = "".join(
        part.read_text() for part in tmp_path.glob("report/part-*")
    ).splitlines()
    assert sorted(output_lines) == PROFILE_LINES


def test_profiles_command_fails_fast_if_output_dir_exists(home, tmp_path, monkeypatch):
    monkeypatch.delattr(lines, "profile_lines")
    (tmp_path / "earlier.txt").write_text("keep me")
    with pytest.raises(FileExistsError):
        cli.main(["profiles", *warehouse_args(home), f"--output={tmp_path}"])
    assert (tmp_path / "earlier.txt").read_text() == "keep me"


def test_run_command_writes_result_of_named_query(spark, data_dir, tmp_path, capsys):
    cli.main(["queries"])
    assert "actor_mean_rating" in capsys.readouterr().out
    cli.main(
        ["run", "actor_mean_rating", f"--data={data_dir}", f"--output={tmp_path}/means"]
    )
    assert sorted_rows(spark.read.parquet(f"{tmp_path}/means")) == [
        ("n1", 3, 8.5),
        ("n2", 3, 8.0),
        ("n3", 2, 6.5),
        ("n4", 1, 5.0),
    ]


def test_archive_command_preserves_lines_and_line_numbers(spark, home, tmp_path):
    cli.main(["archive", f"--delivery={home}/delivery", f"--data={tmp_path}"])
    tsv_lines = [
        "header",
        *(row.replace("|", "\t") for row in SAMPLE_DUMPS[PEOPLE.name]),
    ]
    archived_df = DataFolder(spark, str(tmp_path)).dump_lines(PEOPLE)
    assert sorted_rows(archived_df) == [
        ("all.tsv", n, line) for n, line in enumerate(tsv_lines, 1)
    ]


def test_watch_command_processes_existing_files_once(home, tmp_path, capsys):
    inbox_arg = f"--inbox={home}/tables/title_principals_parquet"
    for _ in range(2):
        cli.main(
            [
                "watch",
                "top-actors",
                *warehouse_args(home),
                inbox_arg,
                f"--home={tmp_path}",
            ]
        )
        assert "|1|n1|Ann|3|" in capsys.readouterr().out.replace(" ", "")


def test_profiles_reflect_merged_updates_until_next_ingest(spark, home, tmp_path):
    def run_profiles(output_dir: str, database: str) -> list[str]:
        cli.main(
            [
                "profiles",
                *warehouse_args(tmp_path, database),
                f"--output={tmp_path}/{output_dir}",
            ]
        )
        part_files = tmp_path.glob(f"{output_dir}/part-*")
        return sorted("".join(part.read_text() for part in part_files).splitlines())

    for name in SAMPLE_DUMPS:
        updates = (
            ["n3\tCyril\t\\N\t\\N\tactor\tt3", "n1\tcut short"]
            if name == PEOPLE.name
            else []
        )
        write_gzip(tmp_path / "later" / name / "all.tsv.gz", ["header", *updates])
    common_args = warehouse_args(tmp_path, "merged")
    data_arg = f"--data={tmp_path}/data"
    ingest_args = [
        "ingest",
        *common_args,
        f"--delivery={home}/delivery",
        f"--landing={tmp_path}/text",
    ]
    cli.main(ingest_args)
    cli.main(["archive", f"--delivery={tmp_path}/later", data_arg])
    for _ in range(2):
        cli.main(["merge", *common_args, data_arg])
    updated_lines = [line.replace("(Cy,", "(Cyril,") for line in PROFILE_LINES]
    assert run_profiles("merged", "a_later_session") == updated_lines != PROFILE_LINES
    cli.main(ingest_args)
    assert run_profiles("reloaded", "merged") == PROFILE_LINES

    cli.main(["store", "quarantine", *common_args, data_arg])
    assert collect_rows(spark.table(f"merged.{QUARANTINE_TABLE}").select("reason")) == [
        ("field_count",)
    ]


@pytest.mark.parametrize(
    ("step", "folder"),
    [
        ("land_dump", "text/title_principals"),
        ("load_dump", "tables/title_principals_parquet"),
    ],
)
def test_rerun_after_partial_failure_produces_same_tables_and_reports(
    spark, home, tmp_path, monkeypatch, step, folder
):
    def fail_on_credits(context, dataset, *args):
        result = original_step(context, dataset, *args)
        if dataset is CREDITS:
            next((tmp_path / folder).rglob("part-*")).write_text(
                "cut off, made up for the test"
            )
            (tmp_path / folder / "_temporary").mkdir()
            raise OSError("machine lost")
        return result

    original_step = getattr(load, step)
    warehouse = Warehouse(spark, step, f"{tmp_path}/tables")
    load_args = warehouse, f"{home}/delivery", f"{tmp_path}/text"
    with monkeypatch.context() as patch, pytest.raises(OSError, match="machine lost"):
        patch.setattr(load, step, fail_on_credits)
        load.load_delivery_and_report(*load_args, f"{tmp_path}/report")
    counts_df = (
        load.load_delivery(*load_args)
        .where("ordinal = 0")
        .select("table_name", "n_rows")
    )
    expected_counts = {
        f"{name}_parquet": len(rows) for name, rows in SAMPLE_DUMPS.items()
    }
    assert dict(collect_rows(counts_df)) == expected_counts
    report_rows = sorted_rows(
        load.load_delivery_and_report(*load_args, f"{tmp_path}/report")
    )
    assert [
        line for report, _, line in report_rows if report == "actor_profile"
    ] == PROFILE_LINES


def test_reconcile_command_reports_rows_dropped_after_landing(home, capsys):
    cli.main(
        ["reconcile", *warehouse_args(home, "reconciled"), f"--landing={home}/text"]
    )
    assert "|title_ratings|9|8|1|0|false|" in capsys.readouterr().out.replace(" ", "")


def test_watch_command_loads_dumps_into_warehouse(spark, home, tmp_path):
    path_args = [f"--inbox={home}/delivery/title_ratings", f"--home={tmp_path}/job"]
    cli.main(
        ["watch", "load-ratings", *warehouse_args(tmp_path, "arriving"), *path_args]
    )
    assert spark.read.parquet(f"{tmp_path}/tables/title_ratings_arrivals").count() == 9


def test_landed_text_remains_queryable_with_sql(spark, home):
    assert spark.sql("SELECT count(*) FROM by_hand_title_ratings").first()[0] == 9
    assert (
        spark.sql("SELECT count(*) FROM by_hand.title_ratings_parquet").first()[0] == 8
    )


def test_missing_years_default_to_as_of_year_even_if_span_is_inverted(spark, data_dir):
    spans = {
        row[0]: row[1:]
        for row in collect_rows(profiles.actor_activity_span(spark, data_dir))
    }
    assert (spans["n3"], spans["n4"], spans["n6"]) == (
        (1999, 2003),
        (2021, 2021),
        (2025, 2021),
    )


def test_actors_without_profile_reports_exclusion_reasons(spark, data_dir):
    assert sorted_rows(actors_without_profile(spark, data_dir)) == [
        ("n4", 1, False, False, False, True),
        ("n6", 1, False, False, True, False),
        ("n9", 1, True, False, True, False),
    ]


def test_report_rules_override_year_list_length_and_acting_categories(spark, data_dir):
    rules = ReportRules(
        as_of_year=2030, list_length=1, acting_categories=("actor", "actress")
    )
    assert dict(collect_rows(lines.profile_lines(DataFolder(spark, data_dir), rules)))[
        "n1"
    ] == (
        "(n1,(((((((Ann,70),2),(1994,2030)),8.5000),Top 1 Titles: (t1,8.5)),"
        "Top 1 Decade: (Bo,3)),[n2, n2]))"
    )


def test_mean_rating_rounds_half_up(spark, tmp_path):
    # 31 credits at 1.0 and one at 1.2 average to 1.00625; the nearest double is slightly smaller.
    data_dir = write_tables(
        tmp_path,
        title_basics=[("t1",)],
        title_ratings=[("t1", Decimal("1.0")), ("t2", Decimal("1.2"))],
        title_principals=make_credits({"t1": ["n1"] * 31, "t2": ["n1", "n2"]}),
        name_basics=[("n1",)],
    )
    [(_, line)] = collect_rows(lines.format_report_lines(spark, data_dir))
    assert line.startswith("(n1,(((((((null,0),32),(2021,2021)),1.0063),")


def test_plans_prune_columns_push_down_filters_and_limit_before_shuffle(
    spark, data_dir
):
    top_actors_plan = physical_plan(rankings.top_actors(spark, data_dir))
    assert "TakeOrderedAndProject" in top_actors_plan
    assert "In(category, [actor,actress,self])" in top_actors_plan
    assert "ReadSchema: struct<nconst:string,category:string>" in top_actors_plan
    careers_df = profiles.summarise_careers(DataFolder(spark, data_dir))
    profile_plans = physical_plan(careers_df) + physical_plan(
        profiles.actor_profile(spark, data_dir)
    )
    assert "row_number(), 10, Partial" in profile_plans
    assert "Python" not in profile_plans and "characters" not in profile_plans


def test_career_totals_and_top_titles_reuse_credits_shuffle(
    spark, spark_settings, data_dir
):
    with spark_settings({"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        careers_df = profiles.summarise_careers(DataFolder(spark, data_dir))
        assert len(careers_df.collect()) == 5
    assert "ReusedExchange [nconst" in physical_plan(careers_df)
