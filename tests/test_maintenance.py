"""Test that merges and backfills are idempotent, restartable and independent of batching."""

from collections import Counter

import pytest

from tests.messy_input import generate_messy_tables
from tests.support import (
    assert_matches_sql,
    list_data_files,
    append_source_file,
    employee,
    make_feed_message,
    collect_row_counts,
    stopping,
    make_pos_line,
    write_input,
)
from tillhouse.maintenance import plain_sql
from tillhouse.maintenance.backfill import pos_backfill_months
from tillhouse.maintenance.merge import (
    employees_upsert,
    pos_merge_feed,
    products_upsert,
)
from tillhouse.maintenance.monthly import employee_monthly_incremental
from tillhouse.maintenance.replay import pos_quarantine_replay
from tillhouse.plans.dataset import RetailData
from tillhouse.plans.refresh import warehouse_full_refresh
from tillhouse.plans.silver import silver_layer_rebuild, silver_pos_transactions
from tillhouse.reports.stores import branch_monthly_kpis
from tillhouse.storage.files import HadoopPath
from tillhouse.storage.warehouse import UnfinishedTableError, Warehouse


@pytest.mark.parametrize(
    ("job", "feed", "query"),
    [
        (pos_merge_feed, "pos_feed", plain_sql.MERGED_LINES),
        (employees_upsert, "employee_feed", plain_sql.MERGED_EMPLOYEES),
        (products_upsert, "product_feed", plain_sql.MERGED_PRODUCTS),
        (employee_monthly_incremental, "pos_feed", plain_sql.MERGED_EMPLOYEE_MONTHS),
    ],
    ids=["lines", "employees", "products", "monthly"],
)
def test_feed_merge_is_incremental_and_idempotent(
    spark, tmp_path, messy_input, job, feed, query
):
    tables = generate_messy_tables(seed=1)
    warehouse_dir = str(tmp_path / "warehouse")
    for batch in (0, 1):
        input_dir = write_input(
            tmp_path / str(batch), **tables | {feed: tables[feed][batch::2]}
        )
        merged = job(spark, input_dir, warehouse_dir)
    assert_matches_sql(merged, query, messy_input)

    files_before = list_data_files(warehouse_dir)
    job(spark, messy_input, warehouse_dir)
    assert list_data_files(warehouse_dir) == files_before


@pytest.fixture
def three_months(spark, tmp_path, warehouse_dir):
    """Load April to June, then add a feed message that moves May's only POS line to July."""
    lines = [make_pos_line(month, month_num=month) for month in (4, 5, 6)]
    input_dir = write_input(
        tmp_path / "input", raw_pos_transactions=lines, raw_employees=[employee(7)]
    )
    employee_monthly_incremental(spark, input_dir, warehouse_dir)
    append_source_file(
        input_dir, "pos_feed", [make_feed_message(1, make_pos_line(5, month_num=7))]
    )
    return input_dir


def test_only_affected_partitions_are_rewritten(spark, three_months, warehouse_dir):
    files_before = list_data_files(warehouse_dir)
    monthly = employee_monthly_incremental(spark, three_months, warehouse_dir)
    assert collect_row_counts(monthly, "month_num") == Counter([(4,), (6,), (7,)])
    changed_partitions = {
        path.parent.name for path in files_before ^ list_data_files(warehouse_dir)
    }
    assert changed_partitions == {"period=202505", "period=202507"}


def test_insert_only_partition_keeps_existing_files(spark, three_months, warehouse_dir):
    april_partition = f"{warehouse_dir}/silver/pos_transactions/period=202504"
    files_before = list_data_files(april_partition)
    append_source_file(
        three_months, "pos_feed", [make_feed_message(2, make_pos_line(44, month_num=4))]
    )
    pos_merge_feed(spark, three_months, warehouse_dir)
    assert files_before < list_data_files(april_partition)


@pytest.mark.parametrize("step", range(1, 11))
def test_rerun_recovers_from_failure_at_any_step(
    spark, three_months, warehouse_dir, step
):
    with stopping(HadoopPath, "write_json", on_call=step):
        employee_monthly_incremental(spark, three_months, warehouse_dir)
    monthly = employee_monthly_incremental(spark, three_months, warehouse_dir)
    catalog_tables = map(
        spark.table, ("gold.employee_monthly", "silver.pos_transactions")
    )
    for table in (monthly, *catalog_tables):
        assert collect_row_counts(table, "month_num") == Counter([(4,), (6,), (7,)])


def test_monthly_table_picks_up_upstream_changes(spark, three_months, warehouse_dir):
    def refresh_and_collect():
        monthly = employee_monthly_incremental(spark, three_months, warehouse_dir)
        return collect_row_counts(monthly, "month_num", "department")

    pos_merge_feed(spark, three_months, warehouse_dir)
    assert refresh_and_collect() == Counter((month, "AUDIO") for month in (4, 6, 7))
    append_source_file(
        three_months,
        "employee_feed",
        [make_feed_message(1, employee(7, department="Video"))],
    )
    employees_upsert(spark, three_months, warehouse_dir)
    assert refresh_and_collect() == Counter((month, "VIDEO") for month in (4, 6, 7))


def test_void_supersedes_older_messages_and_can_be_replayed(
    spark, tmp_path, warehouse_dir
):
    def merge_and_collect_ids(*messages):
        batch_dir = tmp_path / str(len(list(tmp_path.iterdir())))
        input_dir = write_input(
            batch_dir, raw_pos_transactions=[make_pos_line(1)], pos_feed=list(messages)
        )
        return [
            row.message_id
            for row in pos_merge_feed(spark, input_dir, warehouse_dir).collect()
        ]

    void_message = make_feed_message(20, make_pos_line(1, sale_amount="0.00"), hours=2)
    assert merge_and_collect_ids(void_message) == []
    assert merge_and_collect_ids(make_feed_message(30, make_pos_line(1), hours=1)) == []
    silver_pos_transactions(spark, str(tmp_path / "0"), warehouse_dir)
    assert merge_and_collect_ids(void_message) == []
    assert merge_and_collect_ids(make_feed_message(10, make_pos_line(1), hours=3)) == [
        10
    ]


@pytest.mark.parametrize(
    ("reload", "amounts"),
    [
        (silver_layer_rebuild, [77, 77]),
        (warehouse_full_refresh, [77, 77]),
        (pos_backfill_months, [77]),
    ],
)
def test_reload_clears_tombstones_for_reverted_voids(
    spark, tmp_path, warehouse_dir, reload, amounts
):
    def write_batch(name, amount, hours):
        csv_line = {
            "file_name": "a.csv",
            "line_no": 2,
            "line": ",".join(make_pos_line(1).values()),
        }
        feed = [
            make_feed_message(
                n + hours, make_pos_line(n, sale_amount=amount), hours=hours
            )
            for n in (1, 2)
        ]
        sources = {
            "raw_pos_transactions": [make_pos_line(1)],
            "pos_csv": [csv_line],
            "pos_feed": feed,
        }
        return write_input(tmp_path / name, **sources)

    voids_dir = write_batch("voids", "0", hours=20)
    assert pos_merge_feed(spark, voids_dir, warehouse_dir).isEmpty()
    reload(spark, voids_dir, warehouse_dir)
    merged = pos_merge_feed(
        spark, write_batch("older corrections", "77.00", hours=10), warehouse_dir
    )
    assert [row.sale_amount for row in merged.collect()] == amounts


@pytest.mark.parametrize("amount", [77, 0])
def test_duplicate_messages_match_lines_with_edge_case_dates_and_null_ids(
    spark, tmp_path, amount
):
    dates = [None, "0001-01-01", "1969-12-31", "1970-01-01", "2024-02-29", "2024-12-31"]
    dates += ["2099-12-31", "2100-01-01", "9999-12-31"]
    existing_lines = [
        make_pos_line(None, sale_date=day)
        for day in (*dates, "1900-05-05", "2024-06-01")
    ]
    updated_lines = [
        make_pos_line(None, sale_date=day, sale_amount=amount) for day in dates
    ]
    feed = [
        make_feed_message(*indexed_line) for indexed_line in enumerate(updated_lines)
    ] * 2
    input_dir = write_input(
        tmp_path, raw_pos_transactions=existing_lines, pos_feed=feed
    )
    expected = Counter({(20,): 2, (77,): len(dates) if amount else 0})
    assert (
        collect_row_counts(pos_merge_feed(spark, input_dir), "sale_amount") == expected
    )


def test_report_and_backfill_reject_partially_merged_table(
    spark, three_months, warehouse_dir
):
    with stopping(Warehouse, "append"):
        pos_merge_feed(spark, three_months, warehouse_dir)
    with pytest.raises(UnfinishedTableError, match="feed merge"):
        branch_monthly_kpis(spark, warehouse_dir)
    with pytest.raises(UnfinishedTableError, match="feed merge"):
        pos_backfill_months(spark, three_months, warehouse_dir)
    assert not spark.catalog.tableExists("silver.pos_transactions")
    pos_merge_feed(spark, three_months, warehouse_dir)
    months = collect_row_counts(branch_monthly_kpis(spark, warehouse_dir), "month_num")
    assert months == Counter([(4,), (6,), (7,)])


def test_reports_use_materialized_monthly_table_unless_stale(
    spark, three_months, warehouse_dir
):
    materialized = RetailData(spark, warehouse_dir).monthly()
    assert materialized.count() == 3 and all(
        "/gold/" in path for path in materialized.inputFiles()
    )
    pos_merge_feed(spark, three_months, warehouse_dir)
    months = collect_row_counts(RetailData(spark, warehouse_dir).monthly(), "month_num")
    assert months == Counter([(4,), (6,), (7,)])


@pytest.mark.parametrize(
    ("method", "call"), [("append", 1), ("append", 2), ("rewrite", 1)]
)
def test_quarantine_replay_is_restartable_and_idempotent(
    spark, tmp_path, warehouse_dir, method, call
):
    amounts = ["20", "$5", "$5", "(1)", "$0", "$(3)"]
    lines = [
        make_pos_line(amounts.index(amount), sale_amount=amount) for amount in amounts
    ]
    input_dir = write_input(tmp_path / "input", raw_pos_transactions=lines)
    silver_pos_transactions(spark, input_dir, warehouse_dir)
    files_before = list_data_files(f"{warehouse_dir}/silver/pos_transactions")
    with stopping(Warehouse, method, on_call=call):
        pos_quarantine_replay(spark, input_dir, warehouse_dir)
    for _ in range(2):
        months = pos_quarantine_replay(spark, input_dir, warehouse_dir)
        assert months.collect() == [(2025, 7, 3, 24, 2, 4)]
    assert files_before < list_data_files(f"{warehouse_dir}/silver/pos_transactions")
    quarantine = spark.table("quarantine.raw_pos_transactions")
    assert collect_row_counts(quarantine, "sale_amount") == Counter(
        [("$0",), ("$(3)",)]
    )
    silver_pos_transactions(spark, input_dir, warehouse_dir)
    assert (
        pos_quarantine_replay(spark, input_dir, warehouse_dir).first().recovered_lines
        == 2
    )


def test_interrupted_backfill_can_be_rerun(spark, small_input, warehouse_dir):
    with stopping(Warehouse, "replace_partitions"):
        pos_backfill_months(spark, small_input, warehouse_dir)
    unaffected_partition = f"{warehouse_dir}/silver/pos_transactions/period=202402"
    files_before = list_data_files(unaffected_partition)
    months = pos_backfill_months(spark, small_input, warehouse_dir)
    assert_matches_sql(months, plain_sql.BACKFILLED_MONTHS, small_input)
    assert files_before == list_data_files(unaffected_partition) != set()
