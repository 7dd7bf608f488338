from collections import Counter
from pathlib import Path
from types import SimpleNamespace

import pytest

from tests.support import collect_row_counts, stopping
from tillhouse.storage.scratch import (
    CHECKPOINT_DIR_KEY,
    IterativeMaterializer,
    materialize,
    get_shared_folder,
    temporary_tables,
)
from tillhouse.storage.tables import BY_BOOKED_MONTH, Table
from tillhouse.storage.warehouse import Warehouse

NOTES = Table(
    "silver",
    "notes",
    {"year": "int", "month_num": "int", "note": "string"},
    BY_BOOKED_MONTH,
)


def _make_notes_df(spark, note, *months):
    return spark.createDataFrame(
        [(2025, month, note) for month in months], list(NOTES.columns)
    )


@pytest.fixture
def warehouse(spark, warehouse_dir):
    warehouse = Warehouse(spark, warehouse_dir)
    warehouse.replace(NOTES, _make_notes_df(spark, "old", 1, 2, 3))
    return warehouse


def _assert_notes_equal(warehouse, *expected):
    assert collect_row_counts(warehouse.read(NOTES), "month_num", "note") == Counter(
        expected
    )
    assert collect_row_counts(
        warehouse.spark.table(NOTES.full_name), "month_num", "note"
    ) == Counter(expected)


def test_rewrite_replaces_clears_and_adds_partitions(spark, warehouse):
    warehouse.rewrite(
        NOTES, _make_notes_df(spark, "new", 2, 4), [202502, 202503, 202504, 202505]
    )
    _assert_notes_equal(warehouse, (1, "old"), (2, "new"), (4, "new"))


def test_interrupted_rewrite_recovers_deleted_partition(spark, warehouse):
    updated_df = warehouse.read(NOTES, [202502]).union(_make_notes_df(spark, "new", 2))
    with stopping(Warehouse, "finish_rewrite"):
        warehouse.rewrite(NOTES, updated_df, [202502])
    for data_file in Path(warehouse.folder(NOTES), "period=202502").glob("*.parquet"):
        data_file.unlink()

    restarted = Warehouse(spark, warehouse.location)
    restarted.finish_rewrite(NOTES)
    _assert_notes_equal(restarted, (1, "old"), (2, "old"), (2, "new"), (3, "old"))


def test_full_load_cancels_pending_rewrite(spark, warehouse):
    with stopping(Warehouse, "finish_rewrite"):
        warehouse.rewrite(NOTES, _make_notes_df(spark, "stale", 2), [202502])
    warehouse.replace(NOTES, _make_notes_df(spark, "fresh", 2))
    warehouse.finish_rewrite(NOTES)
    _assert_notes_equal(warehouse, (2, "fresh"))


def test_append_ignores_committed_task_output_from_killed_job(spark, warehouse):
    orphan_dir = (
        f"{warehouse.folder(NOTES)}/_temporary/0/task_1_0001_m_000000/period=202504"
    )
    _make_notes_df(spark, "new", 4).write.parquet(orphan_dir)
    warehouse.append(NOTES, _make_notes_df(spark, "new", 4), [202504])
    _assert_notes_equal(warehouse, (1, "old"), (2, "old"), (3, "old"), (4, "new"))


def test_scratch_tables_are_written_to_shared_checkpoint_dir(spark):
    files = materialize(spark.range(5)).inputFiles()
    assert files and all(spark.conf.get(CHECKPOINT_DIR_KEY) in path for path in files)


def test_temporary_table_is_deleted_on_context_exit(spark):
    with temporary_tables(spark) as materializer:
        data_file = Path(
            materializer(spark.range(5)).inputFiles()[0].removeprefix("file://")
        )
        assert data_file.exists()
    assert not data_file.parent.exists()


def test_iterative_materializer_keeps_only_latest_table(spark):
    materializer = IterativeMaterializer()
    first_df = materializer(spark.range(5))
    data_file = Path(first_df.inputFiles()[0].removeprefix("file://"))
    assert materializer(first_df.where("id > 0")).count() == 4
    assert not data_file.exists()


def test_cluster_does_not_fall_back_to_local_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match=CHECKPOINT_DIR_KEY):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))
