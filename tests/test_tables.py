"""Tests that table writes modify only the target partitions and recover from interruptions."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from tests.compare import assert_rows
from tests.rows import list_data_files, stopped_at
from tillhouse.schemas import INT, STRING, MissingColumnsError, build_schema
from tillhouse.session import run_concurrently
from tillhouse.sources import datasets, scratch
from tillhouse.sources.folders import Folder
from tillhouse.sources.literals import create_local_df
from tillhouse.sources.tables import SINK_LOG_FOLDER, Table

SCHEMA = build_schema(key=STRING, value=STRING, part=INT)
INITIAL_ROWS = [
    ("a", "old", 1),
    ("b", "old", 1),
    ("c", "old", 2),
    ("d", "old", 3),
    (None, "old", None),
]


@pytest.fixture
def rows(spark):
    return lambda *values: create_local_df(spark, values, SCHEMA)


@pytest.fixture
def table(house, rows):
    table = house.table("a table", SCHEMA, "part")
    table.overwrite(rows(*INITIAL_ROWS))
    return table


def test_missing_table_reads_as_empty(spark, house, tmp_path):
    assert house.fct_order.read().columns == house.fct_order.schema.names
    assert house.fct_order.read().isEmpty()
    assert datasets.order_item_options(spark, str(tmp_path)).isEmpty()


def test_replace_partitions_preserves_files_in_other_partitions(table, rows):
    unaffected_files = list_data_files(table, 2)
    table.replace_partitions(
        rows(("x", "new", 1), ("y", "new", None)), also_clear=["1", "3"]
    )
    assert_rows(table.read(), [("x", "new", 1), ("y", "new", None), ("c", "old", 2)])
    assert list_data_files(table, 2) == unaffected_files


def test_overwrite_replaces_all_rows(table, rows):
    table.overwrite(rows(("x", "new", 2)))
    assert_rows(table.read(), [("x", "new", 2)])


def test_read_scans_only_requested_partitions(table):
    df = table.read(["2", None, "9"])
    assert_rows(df, [("c", "old", 2), (None, "old", None)])
    assert len(df.inputFiles()) == 2


def test_overwrite_rejects_missing_columns(table, rows):
    with pytest.raises(MissingColumnsError, match="value"):
        table.overwrite(rows(("x", "new", 1)).drop("value"))
    assert_rows(table.read(), INITIAL_ROWS)


def test_upsert_moves_keys_across_partitions_and_matches_null_keys(table, rows):
    unaffected_files = list_data_files(table, 3)
    changes = [("c", "new", 1), ("a", "new", 1), (None, "new", None)]
    table.upsert(rows(*changes), ["key"], also_in=["2"])
    assert_rows(table.read(), [*changes, ("b", "old", 1), ("d", "old", 3)])
    assert list_data_files(table, 3) == unaffected_files


def test_task_failure_during_write_leaves_table_unchanged(table):
    failing_df = table.read().selectExpr(
        "key", "string(raise_error(value)) AS value", "part"
    )
    with pytest.raises(Exception, match="old"):
        table.upsert(failing_df, ["key"])
    table.recover()
    assert_rows(table.read(), INITIAL_ROWS)


@pytest.mark.parametrize("step", ["_publish", "_empty"])
def test_next_write_completes_interrupted_partition_swap(table, rows, step):
    with stopped_at(Table, step):
        table.upsert(rows(("c", "new", 1)), ["key"], also_in=["2"])
    # Worst-case crash: a partition's old files are deleted but its new ones are not yet published.
    for file in list_data_files(table, 1):
        file.unlink()
    table.append(rows(("e", "new", 1)))
    table.append(rows(("f", "new", 1)))
    unchanged_rows = [row for row in INITIAL_ROWS if row[0] != "c"]
    assert_rows(table.read(), [*unchanged_rows, *((key, "new", 1) for key in "cef")])


@pytest.mark.parametrize("stop", [(Folder, "mark"), (Table, "_publish")])
def test_next_rewrite_removes_staging_files_of_interrupted_rewrite(table, rows, stop):
    with stopped_at(*stop):
        table.upsert(rows(("a", "lost", 1)), ["key"])
    table.upsert(rows(("a", "new", 1)), ["key"])
    assert set(Path(table.path).rglob("*.parquet")) == list_data_files(table)
    assert_rows(table.read(), [("a", "new", 1), *INITIAL_ROWS[1:]])


def test_worker_threads_do_not_modify_session_config(spark, table, rows, monkeypatch):
    changed_keys, new_df = [], rows(("x", "new", 1))
    monkeypatch.setattr(
        type(spark.conf), "set", lambda _conf, key, _value: changed_keys.append(key)
    )
    run_concurrently(spark, lambda df: table.upsert(df, ["key"]), [new_df])
    assert changed_keys == []


def test_compaction_merges_small_files_and_preserves_rows(table, rows):
    appended_rows = [("a", "old", 1), (None, "new", None)]
    unaffected_files = list_data_files(table, 2)
    for _ in range(2):
        table.append(rows(*appended_rows))
    assert table.compact(max_small_files=2) == {"1", None}
    assert_rows(table.read(), [*INITIAL_ROWS, *appended_rows * 2])
    assert len(list_data_files(table)) == len(table.partitions())
    assert list_data_files(table, 2) == unaffected_files


def test_compaction_rejects_table_managed_by_streaming_sink(table):
    (Path(table.path) / SINK_LOG_FOLDER).mkdir()
    with pytest.raises(ValueError, match="streaming sink"):
        table.compact()


def test_intermediate_results_use_shared_checkpoint_dir(spark):
    checkpoint_dir = Path(spark.conf.get(scratch.CHECKPOINT_DIR_KEY))
    assert Path(scratch.create_scratch_path(spark, "test")).parent == checkpoint_dir
    with scratch.staged(spark, spark.range(3)) as staged_df:
        assert all(str(checkpoint_dir) in file for file in staged_df.inputFiles())
    assert str(checkpoint_dir) in spark.sparkContext.getCheckpointDir()


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_does_not_fall_back_to_local_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.ensure_checkpoint_folder(SimpleNamespace(sparkContext=context, conf={}))
