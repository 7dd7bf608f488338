"""Test that jobs minimize full shuffles and scans of the POS lines and keep task sizes bounded."""

import pytest
from pyspark.sql.functions import spark_partition_id

from tests.support import (
    SimulatedCrash,
    append_source_file,
    employee,
    make_feed_message,
    collect_row_counts,
    settings,
    stages_run,
    make_pos_line,
    write_input,
)
from tillhouse.jobs import find_jobs
from tillhouse.maintenance.feeds import POS_FEED
from tillhouse.maintenance.merge import merge_feeds
from tillhouse.plans.cleaning import LINES
from tillhouse.plans.dataset import RetailData
from tillhouse.plans.refresh import refresh_from_raw_tables
from tillhouse.plans.silver import silver_pos_transactions
from tillhouse.reports.products import product_pair_affinity
from tillhouse.session import defaults, small_tasks
from tillhouse.storage.tables import BY_BOOKED_MONTH, Table
from tillhouse.storage.warehouse import Warehouse

LINE_COUNT = 1200

FULL_CLEANING_JOBS = [
    "pos_merge_feed",
    "employee_monthly_incremental",
    "warehouse_incremental_update",
    "warehouses_side_by_side",
    "warehouse_gated_publish",
    "silver_pos_transactions",
    "gold_layer_publish",
    "gold_product_performance",
    "gold_employee_trend",
    "pos_backfill_months",
    "gold_employee_monthly",
    "gold_department_summary",
    "gold_store_monthly",
    "pos_quarantine_replay",
    "gold_coaching_targets",
    "silver_layer_rebuild",
    "gold_employee_scorecard",
    "pos_duplicate_conflicts",
]


def _make_pos_lines() -> list[dict]:
    return [
        make_pos_line(i, month_num=i % 3 + 1, sale_date=f"2025-0{i % 3 + 1}-15")
        for i in range(LINE_COUNT)
    ]


@pytest.fixture(scope="module")
def one_quarter(tmp_path_factory):
    return write_input(
        tmp_path_factory.mktemp("quarter"),
        raw_pos_transactions=_make_pos_lines(),
        raw_employees=[employee(7)],
        raw_products=[{"product_id": "50", "product_name": "Kettle"}],
        pos_feed=[make_feed_message(1, make_pos_line(LINE_COUNT))],
    )


def _count_full_shuffles(stages: list) -> int:
    return sum(stage.shuffleWriteRecords() >= LINE_COUNT for stage in stages)


def test_refresh_shuffles_pos_lines_once(spark, one_quarter):
    with stages_run(spark) as stages:
        refresh_from_raw_tables(Warehouse(spark), one_quarter)
    assert _count_full_shuffles(stages) == 1


@pytest.mark.parametrize("job", FULL_CLEANING_JOBS)
def test_job_shuffles_pos_lines_once(spark, one_quarter, job):
    with stages_run(spark) as stages:
        find_jobs()[job](spark, one_quarter).collect()
    assert _count_full_shuffles(stages) == 1


@pytest.mark.parametrize("copies", [3, 2000])
def test_task_size_is_bounded_with_seller_skew_and_duplicates(
    spark, tmp_path, monkeypatch, copies
):
    monkeypatch.setattr("tillhouse.operators.placement.MAX_ROWS_PER_TASK", 200)
    reformatted_keys = {"sale_date": "15/01/2025", "employee_id": " 007"}
    duplicates = [
        make_pos_line(0, month_num=i % 13, **reformatted_keys) for i in range(copies)
    ]
    undated = [make_pos_line(None, sale_date=day) for day in (None, "never")]
    input_dir = write_input(
        tmp_path, raw_pos_transactions=[*_make_pos_lines(), *duplicates, *undated]
    )
    raw_df = RetailData(spark, input_dir).raw(LINES)
    with stages_run(spark) as stages:
        clean_df = LINES.clean_for_storing(raw_df)
        rows_per_task = collect_row_counts(
            clean_df.withColumn("task", spark_partition_id()), "task"
        )
    assert max(rows_per_task.values()) < 250
    assert max(stage.shuffleWriteRecords() for stage in stages) < LINE_COUNT + 10
    assert collect_row_counts(clean_df) == collect_row_counts(LINES.clean(raw_df))


def test_partitioned_write_uses_small_splits_and_restores_config(spark, tmp_path):
    columns = {"year": "int", "month_num": "int", "note": "string"}
    notes_table = Table("silver", "long_notes", columns, BY_BOOKED_MONTH)
    df = spark.range(400_000, numPartitions=4).selectExpr(
        "2025 AS year", "1 AS month_num", "sha2(string(id), 256) AS note"
    )
    df.write.parquet(notes_dir := str(tmp_path / "notes"), compression="none")
    warehouse = Warehouse(spark)
    with settings(
        spark, {"files.maxPartitionBytes": "1g", "files.openCostInBytes": "1"}
    ):
        with defaults(spark, {"spark.sql.files.minPartitionNum": "1"}):
            warehouse.replace(notes_table, spark.read.parquet(notes_dir), gather=False)
        assert spark.conf.get("spark.sql.files.maxPartitionBytes") == "1g"
    assert len(warehouse.read(notes_table).inputFiles()) > 1


def test_pair_affinity_uses_small_tasks_and_counts_baskets_once(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("tillhouse.operators.placement.MAX_ROWS_PER_TASK", 500)
    monkeypatch.setattr("tillhouse.session.SMALL_TASK_BYTES", 8 * 1024)
    receipt_count, product_count = 1000, 10
    for product_id in range(product_count):
        lines = [make_pos_line(i, product_id=product_id) for i in range(receipt_count)]
        append_source_file(tmp_path, "raw_pos_transactions", lines)
    with settings(spark, {"adaptive.coalescePartitions.minPartitionSize": "1k"}):
        with stages_run(spark) as stages:
            pairs = collect_row_counts(
                product_pair_affinity(spark, str(tmp_path)), "pair_baskets", "lift"
            )
    assert pairs == {(receipt_count, 1.0): 45}
    large_stages = [
        stage
        for stage in stages
        if stage.shuffleReadRecords() >= receipt_count * product_count
    ]
    assert min(stage.numCompleteTasks() for stage in large_stages) >= 8
    # These stages clean the lines, compute basket sizes, drop rare products and generate pairs.
    assert len(large_stages) <= 4


def test_small_tasks_handles_unknown_size_and_restores_config(spark):
    original_conf = spark.conf.getAll
    unknown_size_df = spark.sparkContext.parallelize([(1,)]).toDF("id int")
    with pytest.raises(SimulatedCrash), small_tasks(unknown_size_df):
        partitions_key = "spark.sql.shuffle.partitions"
        assert spark.conf.get(partitions_key) == original_conf[partitions_key]
        raise SimulatedCrash
    assert spark.conf.getAll == original_conf


def test_merge_with_many_inserts_does_not_shuffle_updated_partition(
    spark, tmp_path, warehouse_dir
):
    existing_rows = [make_pos_line(i) for i in range(30_000)]
    new_rows = [
        make_pos_line(i, month_num=8, sale_date="2025-08-01") for i in range(10_000)
    ]
    correction = make_pos_line(0, sale_date="2025-07-31", sale_amount="5.00")
    input_dir = write_input(
        tmp_path / "input",
        raw_pos_transactions=[*existing_rows, make_pos_line(0, sale_date="2025-07-31")],
        pos_feed=[
            make_feed_message(*id_and_row)
            for id_and_row in enumerate([*new_rows, correction])
        ],
    )
    silver_pos_transactions(spark, input_dir, warehouse_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    with settings(spark, {"autoBroadcastJoinThreshold": "8k"}), stages_run(
        spark
    ) as stages:
        merge_feeds(warehouse, input_dir, [POS_FEED])
    assert max(stage.shuffleWriteRecords() for stage in stages) < len(existing_rows)
    assert collect_row_counts(warehouse.read(LINES.table), "sale_amount") == {
        (20,): 40_000,
        (5,): 1,
    }


def test_merge_avoids_redundant_feed_scans(spark, tmp_path):
    new_rows = [
        make_pos_line(i, month_num=8, sale_date="2025-08-01") for i in range(LINE_COUNT)
    ]
    rows = [
        *new_rows,
        make_pos_line(1, sale_amount="5.00"),
        make_pos_line(2, sale_amount="0"),
    ]
    input_dir = write_input(
        tmp_path,
        raw_pos_transactions=[make_pos_line(1), make_pos_line(2)],
        pos_feed=[make_feed_message(*id_and_row) for id_and_row in enumerate(rows)],
    )
    silver_pos_transactions(spark, input_dir, input_dir)
    warehouse = Warehouse(spark, input_dir)
    with stages_run(spark) as stages:
        merge_feeds(warehouse, input_dir, [POS_FEED])
    assert sum(stage.inputRecords() for stage in stages) // LINE_COUNT <= 9
    assert collect_row_counts(warehouse.read(LINES.table), "sale_amount") == {
        (20,): LINE_COUNT,
        (5,): 1,
    }
