"""Tests for scratch storage, partitioned tables and keyed table merges."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from cinelake.plans.ingest.tables import (
    PARTITIONED_TITLES,
    overwrite_decade_partition,
    write_titles_by_decade,
)
from cinelake.sources.catalogue import DataFolder
from cinelake.sources.folders import ManagedFolder
from cinelake.sources.keyed_table import KeyedTable
from cinelake.sources.schemas import TITLES
from cinelake.sources.scratch import save, scratch_scope, get_shared_root
from cinelake.sources.warehouse import Warehouse
from tests.catalogues import make_df
from tests.compare import sorted_rows

KEY_VALUE_SCHEMA = "key string, value int"


@pytest.fixture
def table(spark, tmp_path) -> KeyedTable:
    table = KeyedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, "key", max_changes=3)
    table.replace(
        make_df(spark, [("a", 1), ("a", 1), ("b", 2), (None, 3)], KEY_VALUE_SCHEMA), 0
    )
    return table


def test_save_writes_to_checkpoint_dir_and_cleans_up_on_scope_exit(spark):
    with scratch_scope():
        saved = save(spark.range(5), total=F.sum("id"))
        assert (saved.count, saved.metrics) == (5, {"total": 10})
        assert Path(saved.folder.path).parent == Path(
            spark.conf.get("spark.checkpoint.dir")
        )
    assert not saved.folder.exists()


def test_get_shared_root_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_root(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_managed_folder_rejects_existing_path(spark, tmp_path):
    with pytest.raises(FileExistsError):
        ManagedFolder(spark, str(tmp_path))


def test_warehouse_raises_on_invalid_database_name_or_missing_table(spark, tmp_path):
    with pytest.raises(ValueError, match="plain SQL name"):
        Warehouse(spark, "two words", str(tmp_path))
    with pytest.raises(FileNotFoundError, match="title_basics_parquet"):
        Warehouse.scratch(spark).catalogue().table(TITLES)


def test_overwriting_decade_partition_preserves_other_partition_files(spark):
    def make_titles_df(**years: int | None):
        rows = [
            (tconst, None, None, None, None, year) for tconst, year in years.items()
        ]
        return make_df(spark, rows, TITLES.schema)

    warehouse = Warehouse.scratch(spark)
    files_before = set(
        write_titles_by_decade(
            warehouse, make_titles_df(a=1994, b=2001, c=2009, d=None)
        ).inputFiles()
    )
    overwrite_decade_partition(
        warehouse, make_titles_df(b=2000, e=2009, f=1999, g=2010), 2000
    )
    titles_df = warehouse.table(PARTITIONED_TITLES)
    decade_by_title = dict(sorted_rows(titles_df.select("tconst", "decade")))
    assert decade_by_title == {"a": 1990, "b": 2000, "d": None, "e": 2000}
    assert files_before & set(titles_df.inputFiles()) == {
        file for file in files_before if "=2000" not in file
    }


def test_merge_replaces_all_rows_for_matched_keys_and_retains_earlier_versions(
    spark, table
):
    deletes_df = make_df(spark, [("b",)], KEY_VALUE_SCHEMA)
    table.merge(
        make_df(spark, [("a", 7), (None, 8), ("c", 9), ("c", 9)], KEY_VALUE_SCHEMA),
        1,
        deleted=deletes_df,
    )
    assert sorted_rows(table.read()) == [(None, 8), ("a", 7), ("c", 9), ("c", 9)]
    table.append(make_df(spark, [("b", 5)], KEY_VALUE_SCHEMA), 2)
    assert sorted_rows(table.read()) == [
        (None, 8),
        ("a", 7),
        ("b", 5),
        ("c", 9),
        ("c", 9),
    ]
    assert sorted_rows(table.read(0)) == [(None, 3), ("a", 1), ("a", 1), ("b", 2)]


def test_read_filtered_by_keys_returns_latest_rows(spark, table):
    table.merge(
        make_df(spark, [("a", 7), ("c", 9)], KEY_VALUE_SCHEMA),
        1,
        deleted=make_df(spark, [("b",)], KEY_VALUE_SCHEMA),
    )
    table.merge(make_df(spark, [("a", 8)], KEY_VALUE_SCHEMA), 2)
    keys_df = make_df(spark, [("a",), ("b",), ("z",), (None,)], "key string")
    assert sorted_rows(table.read(only=keys_df)) == [(None, 3), ("a", 8)]


def test_merge_is_atomic_and_idempotent(spark, table):
    rows_before = sorted_rows(table.read())
    failing_col = (
        F.when(F.col("id") == 3, F.raise_error("stop")).otherwise(0).alias("value")
    )
    with pytest.raises(Exception, match="stop"):
        table.merge(spark.range(4).select(F.lit("a").alias("key"), failing_col), 1)
    assert sorted_rows(table.read()) == rows_before
    for value in (7, 8):
        table.merge(make_df(spark, [("a", value)], KEY_VALUE_SCHEMA), 1)
    assert sorted_rows(table.read()) == [(None, 3), ("a", 7), ("b", 2)]


def test_accumulated_merges_are_compacted_into_new_snapshot(spark, table):
    for version in range(1, 5):
        table.merge(
            make_df(
                spark, [("a", version), (f"k{version % 2}", version)], KEY_VALUE_SCHEMA
            ),
            version,
        )
    assert sorted_rows(table.read()) == [
        (None, 3),
        ("a", 4),
        ("b", 2),
        ("k0", 4),
        ("k1", 3),
    ]
    assert len({Path(file).parent for file in table.read().inputFiles()}) == 2


@pytest.mark.parametrize("change", [KeyedTable.append, KeyedTable.merge])
def test_small_batches_avoid_full_rewrite_and_keep_directory_count_bounded(
    spark, tmp_path, change
):
    table = KeyedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, "key", max_changes=6)
    table.replace(spark.range(50_000).selectExpr("string(id) AS key", "1 AS value"), 0)
    for version in range(1, 33):
        change(table, make_df(spark, [(f"new{version}", 2)], KEY_VALUE_SCHEMA), version)
        assert len(list(tmp_path.iterdir())) <= 8
    assert len(list(tmp_path.glob("*-full-*"))) == 1
    assert (table.read(31).count(), table.read().count()) == (50_031, 50_032)
    with pytest.raises(LookupError, match="no longer kept"):
        table.read(3)


def test_compaction_preserves_deletes_and_only_owning_writer_removes_directories(
    spark, tmp_path
):
    def open_table() -> KeyedTable:
        return KeyedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, "key", max_changes=2)

    open_table().replace(
        spark.range(50_000).selectExpr("string(id) AS key", "1 AS value"), 0
    )
    for version in range(1, 5):
        deletes_df = make_df(spark, [(str(version),)], KEY_VALUE_SCHEMA)
        open_table().merge(
            make_df(spark, [("0", version)], KEY_VALUE_SCHEMA),
            version,
            deleted=deletes_df,
        )
    assert sorted_rows(open_table().read().where("int(key) < 6")) == [
        ("0", 4),
        ("5", 1),
    ]
    # The first merge and first compaction were superseded only after their writers were discarded.
    assert len(open_table().superseded()) == 2


def test_scope_exit_drops_scratch_warehouse_but_keeps_source_files(spark, awkward_dir):
    with scratch_scope():
        warehouse = Warehouse.over(DataFolder(spark, awkward_dir))
        n_titles = warehouse.catalogue().titles.count()
    assert not spark.catalog.databaseExists(warehouse.database)
    assert DataFolder(spark, awkward_dir).titles.count() == n_titles
