"""Tests for reading, writing and parsing dump files. The malformed lines are synthetic."""

import gzip
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from cinelake.functions.fields import parse_field
from cinelake.plans.quality.quarantine import accepted_table_name, quarantine
from cinelake.sources.dump_files import (
    read_archive_lines,
    read_dump,
    decompress_dump,
    write_dump,
)
from cinelake.sources.dump_rows import parse_rows
from cinelake.sources.schemas import CREDITS, DUMP_LINES, RATINGS
from cinelake.sources.warehouse import Warehouse
from tests.catalogues import make_df, write_gzip
from tests.compare import physical_plan, collect_rows, sorted_rows

PARSE_CASES_BY_TYPE = {
    "string": {"\\N": None, "": None, " \\N": " \\N", '"a': '"a', " a ": " a "},
    "int": {
        **{"007": 7, " +7 ": 7, "-2147483648": -(2**31), "2147483648": None},
        **dict.fromkeys(
            ["19.5", "1964.0", "1e3", "1,204", "abc", "7\x0b", "7\u2028", "٧", "- 7"]
        ),
    },
    "decimal(10,1)": {
        **{"7.25": Decimal("7.3"), "7.249": Decimal("7.2"), "-7.25": Decimal("-7.3")},
        **{" 8": Decimal("8.0"), ".5": Decimal("0.5"), "0." + "4" * 60: Decimal("0.4")},
        **dict.fromkeys(["6,4", ".", "NaN", "1e1", "999999999.95", "9" * 60]),
    },
    "boolean": {
        "0": False,
        " 1": True,
        "FALSE": False,
        "True": True,
        "yes": None,
        "2019": None,
    },
    "array<string>": {
        "x,\\N,": ["x", None, ""],
        ", a": ["", " a"],
        "\\N": None,
        "": None,
    },
}


def collect_in_file_order(lines_df) -> list[tuple]:
    return collect_rows(lines_df.orderBy("file_name", "place").drop("place"))


@pytest.mark.parametrize("data_type", PARSE_CASES_BY_TYPE)
def test_parse_field_returns_typed_value_or_null(spark, data_type):
    raw_df = make_df(
        spark, [(text,) for text in PARSE_CASES_BY_TYPE[data_type]], "text string"
    )
    parsed_df = raw_df.select(
        "text", parse_field(F.col("text"), DataType.fromDDL(data_type))
    )
    assert dict(collect_rows(parsed_df)) == PARSE_CASES_BY_TYPE[data_type]


def test_parse_rows_pads_or_truncates_to_schema_and_treats_quotes_as_literals(spark):
    lines = ["t1\t1", 't2\t2\tn\t"open\tjob\t["x"]\textra', " \t", ""]
    assert sorted_rows(
        parse_rows(make_df(spark, list(zip(lines)), "raw_line string"), CREDITS)
    ) == [
        ("t1", 1, None, None, None, None),
        ("t2", 2, "n", '"open', "job", '["x"]'),
    ]


@pytest.mark.parametrize("split_bytes", ["37", "1000000"])
def test_read_dump_drops_only_headers_regardless_of_partition_size(
    spark, spark_settings, tmp_path, split_bytes
):
    files = {
        "a": ["head" * 30, *(f"line {n}" for n in range(60)), "head" * 30, ""],
        "b": ["", "", "after a blank header"],
        "c": ["only a header"],
        "d": ["head", "head"],
    }
    for name, lines in files.items():
        (tmp_path / name).write_text("".join(f"{line}\n" for line in lines))
    settings = {
        "spark.sql.files.maxPartitionBytes": split_bytes,
        "spark.sql.files.openCostInBytes": "0",
        "spark.sql.files.minPartitionNum": "1",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "2",
    }
    with spark_settings(settings):
        data_lines_df = read_dump(spark, str(tmp_path))
        assert "Exchange" not in physical_plan(data_lines_df)
        assert collect_in_file_order(data_lines_df) == [
            (name, line) for name in files for line in files[name][1:]
        ]
        assert sorted_rows(read_archive_lines(spark, str(tmp_path))) == [
            (name, n, line) for name in files for n, line in enumerate(files[name], 1)
        ]


def test_decompress_dump_is_idempotent_and_preserves_bytes(spark, tmp_path):
    write_gzip(
        tmp_path / "gz/a.tsv.gz", ["h", ' "x\\ ', "", "日本", *map(str, range(5000))]
    )
    write_gzip(tmp_path / "gz/b.tsv.gz", ["other header", "h"])
    for _ in range(2):
        decompress_dump(spark, f"{tmp_path}/gz", f"{tmp_path}/text")
    decompressed = [
        part.read_bytes() for part in sorted(tmp_path.glob("text/**/part-*"))
    ]
    assert decompressed == [
        gzip.decompress(file.read_bytes()) for file in sorted(tmp_path.glob("gz/*"))
    ]


def test_write_dump_splits_large_file_and_repeats_header_in_each_part(spark, tmp_path):
    lines_df = make_df(
        spark, [("big", n, f"line {n}") for n in range(60, 0, -1)], DUMP_LINES
    )
    write_dump(lines_df, f"{tmp_path}/gz", gzipped=True, max_lines=5)
    decompress_dump(spark, f"{tmp_path}/gz", f"{tmp_path}/text")
    lines_per_part = [
        part.read_text().splitlines() for part in tmp_path.glob("text/**/part-*")
    ]
    assert len(lines_per_part) == 13 and {lines[0] for lines in lines_per_part} == {
        "line 1"
    }
    data_lines_df = read_dump(spark, f"{tmp_path}/text")
    assert collect_in_file_order(data_lines_df) == [
        ("big", f"line {n}") for n in range(2, 61)
    ]
    assert sorted_rows(read_archive_lines(spark, f"{tmp_path}/gz")) == sorted_rows(
        lines_df
    )


def test_quarantine_reports_first_failure_reason_and_parses_valid_rows(spark):
    lines = [
        "id\tr\tv",
        "t1\t7\t1",
        " ",
        "id\tr\tv",
        "t2\t7",
        "\\N\tx\t1",
        "t3\t7\tx",
        "t3\t7\tx",
    ]
    archive_rows = [("a", n, line) for n, line in enumerate(lines, 1)]
    archive_rows += [
        ("b", 1, "t4\t1\t1"),
        ("b", 2, "t1\t7\t1"),
        ("c", 1, "h"),
        ("c", 2, "t4\t1\t1"),
    ]
    warehouse = Warehouse.scratch(spark)
    rejected_df = quarantine(
        warehouse, {RATINGS: make_df(spark, archive_rows, DUMP_LINES)}
    )
    assert sorted_rows(
        rejected_df.select("file_name", "line_no", "reason", "bad_column")
    ) == [
        ("a", 3, "blank", None),
        ("a", 4, "header", None),
        ("a", 5, "field_count", None),
        ("a", 6, "missing_id", None),
        ("a", 7, "bad_value", "numvotes"),
        ("a", 8, "bad_value", "numvotes"),
        ("b", 2, "repeat", None),
    ]
    accepted = sorted_rows(warehouse.table(accepted_table_name(RATINGS)))
    assert accepted == [("t1", Decimal("7.0"), 1), ("t4", Decimal("1.0"), 1)]
