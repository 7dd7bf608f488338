"""Tests for warehouse isolation, reopening, multi-table updates and pre-publish validation."""

from collections import Counter
from decimal import Decimal

import pytest
from pyspark.errors import AnalysisException

from tests.support import (
    list_data_files,
    employee,
    make_feed_message,
    collect_row_counts,
    stopping,
    make_pos_line,
    write_input,
)
from tillhouse.maintenance.merge import pos_merge_feed
from tillhouse.maintenance.update import warehouse_incremental_update
from tillhouse.plans import gate, gold, silver
from tillhouse.plans.refresh import build_inventory, refresh_from_raw_tables, reopen
from tillhouse.reports.stores import branch_monthly_kpis
from tillhouse.sources.inputs import InputFolder
from tillhouse.storage.catalog import NameTakenError
from tillhouse.storage.warehouse import UnfinishedTableError, Warehouse

KETTLE = {"product_id": "50", "product_name": "Kettle"}


def _write_sales_input(folder, *amounts, **overrides):
    lines = [
        make_pos_line(number, sale_amount=amount)
        for number, amount in enumerate(amounts)
    ]
    defaults = {"raw_employees": [employee(7)], "raw_products": [KETTLE]}
    return write_input(folder, **defaults | {"raw_pos_transactions": lines} | overrides)


def _read_published_sales(spark, schema="gold"):
    return spark.table(f"{schema}.vw_store_monthly").first().store_total_sales


def test_result_is_unchanged_when_another_warehouse_reuses_catalog_names(
    spark, tmp_path
):
    results = [
        job(spark, _write_sales_input(tmp_path / f"{job.__name__}{amount}", amount))
        for amount in (10, 25)
        for job in (gold.gold_employee_trend, gold.gold_layer_publish)
    ]
    assert [df.agg({"total_sales": "max"}).first()[0] for df in results] == [
        10,
        10,
        25,
        25,
    ]
    assert _read_published_sales(spark) == 25


def test_namespaces_isolate_warehouses_and_are_persisted(spark, tmp_path):
    correction = [make_feed_message(1, make_pos_line(0, sale_amount=77))]
    for name, amount in (("east", 10), ("west", 25)):
        input_dir = _write_sales_input(tmp_path / name, amount, pos_feed=correction)
        refresh_from_raw_tables(Warehouse(spark, input_dir, namespace=name), input_dir)
    pos_merge_feed(spark, str(tmp_path / "east"), str(tmp_path / "east"))
    assert [
        _read_published_sales(spark, name) for name in ("east_gold", "west_gold")
    ] == [77, 25]
    with pytest.raises(ValueError, match="plain SQL name"):
        Warehouse(spark, namespace="a.b")


@pytest.mark.parametrize(
    "name, kind",
    [("own_silver.employees", "TABLE"), ("own_gold.vw_store_monthly", "VIEW")],
)
def test_name_conflict_fails_build_and_preserves_existing_object(
    spark, tmp_path, name, kind
):
    input_dir = _write_sales_input(tmp_path, 10)
    warehouse = Warehouse(spark, str(tmp_path / "new"), namespace="own")
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS {name.partition('.')[0]}")
    spark.sql(f"CREATE {kind} {name} AS SELECT 'mine' AS owner")
    with pytest.raises(NameTakenError, match=name):
        refresh_from_raw_tables(warehouse, input_dir)
    assert not list_data_files(tmp_path / "new")
    with pytest.raises(NameTakenError, match=name):
        gold.gold_store_monthly(spark, input_dir, warehouse.location)
    assert spark.table(name).collect() == [("mine",)]
    spark.sql(f"DROP {kind} {name}")


def test_reopen_restores_catalog_without_rewriting_data(spark, tmp_path, warehouse_dir):
    input_dir = _write_sales_input(
        tmp_path / "input",
        10,
        pos_feed=[make_feed_message(1, make_pos_line(0, sale_amount=77))],
    )
    refresh_from_raw_tables(
        warehouse := Warehouse(spark, warehouse_dir, namespace="kept"), input_dir
    )
    inventory = collect_row_counts(build_inventory(warehouse))
    files = list_data_files(warehouse_dir)
    for layer in ("gold", "silver", "bronze"):
        spark.sql(f"DROP SCHEMA kept_{layer} CASCADE")

    reopen(spark, warehouse_dir)
    assert (
        collect_row_counts(build_inventory(reopen(spark, warehouse_dir))) == inventory
        and len(inventory) == 13
    )
    assert list_data_files(warehouse_dir) == files
    with stopping(Warehouse, "rewrite"):
        pos_merge_feed(spark, input_dir, warehouse_dir)
    for incomplete_or_missing in (warehouse_dir, input_dir):
        with pytest.raises(UnfinishedTableError, match="silver.pos_transactions"):
            reopen(spark, incomplete_or_missing)
    pos_merge_feed(spark, input_dir, warehouse_dir)
    assert _read_published_sales(spark, "kept_gold") == 77


def test_interrupted_update_blocks_reads_and_resumes_with_original_snapshot(
    spark, tmp_path
):
    departments = {7: "Audio", 8: "Toys", 9: "Books"}
    input_dir = _write_sales_input(
        tmp_path,
        raw_pos_transactions=[
            make_pos_line(seller, employee_id=seller) for seller in departments
        ],
        raw_employees=[
            employee(seller, department=name) for seller, name in departments.items()
        ],
        employee_feed=[make_feed_message(1, employee(7, department="Video"))],
        pos_feed=[
            make_feed_message(1, make_pos_line(8, employee_id=8, service_sold=1))
        ],
        product_feed=[
            make_feed_message(1, {"product_id": "51", "product_name": "Toaster"})
        ],
    )
    with stopping(Warehouse, "append"):
        warehouse_incremental_update(spark, input_dir, input_dir)
    with pytest.raises(AnalysisException):
        _read_published_sales(spark)
    with pytest.raises(UnfinishedTableError, match="update from all feeds"):
        branch_monthly_kpis(spark, input_dir)

    changes = warehouse_incremental_update(spark, input_dir, input_dir)
    assert sorted(changes.drop("year", "month_num").collect()) == [
        ("AUDIO", "removed", 1, None, 20, None, 0, None),
        ("BOOKS", "unchanged", 1, 1, 20, 20, 0, 0),
        ("TOYS", "restated", 1, 1, 20, 20, 0, 0),
        ("VIDEO", "added", None, 1, None, 20, None, 0),
    ]
    assert spark.table("silver.products").count() == 2


def test_delivery_is_published_only_if_all_tables_pass_validation(
    spark, tmp_path, warehouse_dir
):
    def try_publish(name, *amounts, min_percent=50, **sources):
        inputs = InputFolder(
            spark, _write_sales_input(tmp_path / name, *amounts, **sources)
        )
        results = gate.validate_and_publish(
            Warehouse(spark, warehouse_dir), inputs.raw, min_percent
        )
        return {row.table_name: row[1:] for row in results.collect()}

    assert try_publish("first", 1, 1, 1, 1)["pos_transactions"] == (
        4,
        4,
        0,
        True,
        True,
        4,
    )
    files = list_data_files(warehouse_dir)
    assert try_publish("truncated", 5)["pos_transactions"] == (1, 1, 4, False, False, 4)
    assert try_publish("unreadable", 5, 5, *"xyz")["pos_transactions"] == (
        5,
        2,
        4,
        False,
        False,
        4,
    )
    assert try_publish("strict", 5, 5, min_percent=50.1)["employees"] == (
        1,
        1,
        1,
        True,
        False,
        1,
    )
    assert try_publish("empty", 5, 5, raw_products=[])["products"] == (
        0,
        0,
        1,
        False,
        False,
        1,
    )
    assert (list_data_files(warehouse_dir), _read_published_sales(spark)) == (files, 4)

    assert try_publish("just enough", 5, 5, *"xy")["pos_transactions"] == (
        4,
        2,
        4,
        True,
        True,
        2,
    )
    lines = spark.table("silver.pos_transactions")
    assert collect_row_counts(lines, "sale_amount") == Counter({(Decimal(5),): 2})


def test_report_rejects_partially_rebuilt_layer(spark, tmp_path):
    input_dir = _write_sales_input(tmp_path, 10)
    with stopping(Warehouse, "replace", on_call=3):
        silver.silver_layer_rebuild(spark, input_dir, input_dir)
    with pytest.raises(UnfinishedTableError, match="full load"):
        branch_monthly_kpis(spark, input_dir)
    silver.silver_layer_rebuild(spark, input_dir, input_dir)
    assert branch_monthly_kpis(spark, input_dir).count() == 1
