"""Test that the co-star stream scans its stored links once per step, using synthetic data."""

import pytest

from cinelake.sources.keyed_table import KeyedTable
from cinelake.streaming.credits import CostarLinks
from tests.catalogues import make_df
from tests.compare import sorted_rows
from tests.traffic import count_rows_read

MEMBERS_SCHEMA = "tconst string, nconst string"
KEY_VALUE_SCHEMA = "key string, value int"


def test_stored_links_are_scanned_once(spark, tmp_path):
    job = CostarLinks(spark, f"{tmp_path}/job")
    for version in (1, 2, 3):
        job.apply(
            make_df(
                spark, [(f"t{version}", person) for person in "abc"], MEMBERS_SCHEMA
            ),
            version,
        )
    assert count_rows_read(spark, tmp_path, job.result().collect) == 3 * 3


@pytest.mark.parametrize("max_broadcast_rows", [0, 1000])
def test_handles_edge_case_rows_with_and_without_broadcast(
    spark, tmp_path, monkeypatch, max_broadcast_rows
):
    monkeypatch.setattr(
        "cinelake.streaming.credits.MAX_BROADCAST_ROWS", max_broadcast_rows
    )
    batches = [
        [("t1", "a"), ("t1", "a"), ("t1", "b"), ("t2", "y"), ("t2", "z"), (None, "a")],
        [("t1", "b"), (None, "b"), ("t3", "a")],
        [("t3", "b"), ("t3", ""), ("t3", "b")],
        [("t1", ""), ("t4", "y"), ("t4", "z")],
    ]
    job = CostarLinks(spark, str(tmp_path))
    for version, rows in enumerate(batches, 1):
        job.apply(make_df(spark, rows, MEMBERS_SCHEMA), version)
    assert sorted_rows(job.result()) == [
        ("", "a", 2),
        ("", "b", 2),
        ("a", "b", 2),
        ("y", "z", 2),
    ]


def test_one_row_per_key_preserves_nulls_and_deletes_after_compaction(spark, tmp_path):
    table = KeyedTable(
        spark,
        str(tmp_path),
        KEY_VALUE_SCHEMA,
        "key",
        max_changes=2,
        one_row_per_key=True,
    )
    table.replace(make_df(spark, [("a", 1), ("b", 2), (None, 3)], KEY_VALUE_SCHEMA), 0)
    table.merge(
        make_df(spark, [("a", None), (None, 4)], KEY_VALUE_SCHEMA),
        1,
        make_df(spark, [("b",)], KEY_VALUE_SCHEMA),
    )
    assert sorted_rows(table.read()) == [(None, 4), ("a", None)]
    assert sorted_rows(table.read(only=make_df(spark, [(None,)], "key string"))) == [
        (None, 4)
    ]
    table.append(make_df(spark, [("b", 5)], KEY_VALUE_SCHEMA), 2)
    assert sorted_rows(table.read()) == [(None, 4), ("a", None), ("b", 5)]
