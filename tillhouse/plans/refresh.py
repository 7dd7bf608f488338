"""Warehouse-level operations: full refresh, reopening a stored warehouse, and inventory."""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillhouse.concurrency import map_concurrently
from tillhouse.operators.joins import union_all
from tillhouse.plans import bronze, gold, silver
from tillhouse.plans.cleaning import ENTITIES, LINES, Entity
from tillhouse.plans.views import STORE_MONTHLY, VIEWS
from tillhouse.sources import layouts
from tillhouse.sources.inputs import InputFolder
from tillhouse.sources.layouts import Layout
from tillhouse.storage.scratch import materialize
from tillhouse.storage.tables import Table
from tillhouse.storage.warehouse import UnfinishedTableError, Warehouse

log = logging.getLogger(__name__)

TABLES = (
    *map(bronze.raw_table, layouts.ALL_LAYOUTS),
    *(entity.table for entity in ENTITIES),
)


def refresh(warehouse: Warehouse, input_dir: str) -> None:
    """Rebuild all six tables and seven views from the CSV files, layer by layer.

    Restarting with the same run id reuses the tables that run completed and overwrites the rest,
    including any partial output from the interrupted attempt.
    """

    def load_bronze(layout: Layout) -> None:
        if not _reuse_completed_tables(
            warehouse, bronze.raw_table(layout), bronze.quarantine_table(layout)
        ):
            bronze.load(
                warehouse, InputFolder(warehouse.spark, input_dir).delivery(layout)
            )

    warehouse.catalog.require_free(*map(bronze.quarantine_table, layouts.ALL_LAYOUTS))
    _build(warehouse, load_bronze)


def refresh_from_raw_tables(warehouse: Warehouse, input_dir: str) -> None:
    """Like `refresh`, but copy the bronze layer from externally loaded raw tables."""

    def load_bronze(layout: Layout) -> None:
        if not _reuse_completed_tables(warehouse, table := bronze.raw_table(layout)):
            warehouse.replace(
                table, InputFolder(warehouse.spark, input_dir).raw(layout)
            )

    _build(warehouse, load_bronze)


def _build(warehouse: Warehouse, load_bronze: Callable[[Layout], None]) -> None:
    def build_silver(entity: Entity) -> None:
        if not _reuse_completed_tables(warehouse, entity.table):
            raw_df = warehouse.read(bronze.raw_table(entity.layout))
            silver.replace(warehouse, entity, entity.clean_for_storing(raw_df))

    warehouse.catalog.require_free(*TABLES, *VIEWS)
    log.info("run %s: loading the bronze layer", warehouse.run_id)
    map_concurrently(warehouse.spark, load_bronze, layouts.ALL_LAYOUTS)
    log.info("run %s: cleaning the silver layer", warehouse.run_id)
    with silver.reload_transaction(warehouse, *ENTITIES):
        map_concurrently(warehouse.spark, build_silver, ENTITIES)
    log.info("run %s: publishing the gold layer", warehouse.run_id)
    gold.publish(warehouse)
    log.info("run %s: done", warehouse.run_id)


def _reuse_completed_tables(warehouse: Warehouse, *tables: Table) -> bool:
    """Register the tables and return True if this run has already completed all of them."""
    if not all(map(warehouse.finished_in_this_run, tables)):
        return False
    for table in tables:
        warehouse.register(table)
        log.info("%s: kept from before the stop", table.full_name)
    return True


def reopen(spark: SparkSession, warehouse_dir: str) -> Warehouse:
    """Re-register a stored warehouse's six tables and seven views without scanning any rows.

    Raises an error before registering anything if a table is missing or incomplete.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    warehouse.require_whole(*TABLES)
    if missing := [table.full_name for table in TABLES if not warehouse.holds(table)]:
        raise UnfinishedTableError(
            f"{warehouse_dir} has no finished {', '.join(missing)}"
        )
    warehouse.catalog.require_free(*TABLES, *VIEWS)
    map_concurrently(spark, warehouse.register, TABLES)
    gold.publish(warehouse)
    return warehouse


def build_inventory(warehouse: Warehouse) -> DataFrame:
    """Return the current row count and revenue of each table and view, read through the catalog."""
    relations = [
        *((table, "sale_amount" if table == LINES.table else None) for table in TABLES),
        *((view, view.sales_column) for view in VIEWS),
    ]
    summaries = (
        gold.summarize_rows_and_sales(
            warehouse,
            relation,
            sales_column,
            layer=relation.layer,
            object_name=relation.name,
        )
        for relation, sales_column in relations
    )
    return materialize(union_all(summaries))


def reopened_inventory(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Re-register a stored warehouse's tables and views and return its inventory."""
    return build_inventory(reopen(spark, warehouse_dir))


def warehouse_full_refresh(
    spark: SparkSession,
    input_dir: str,
    warehouse_dir: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Run a full refresh from the CSV files and return the monthly store summary."""
    warehouse = Warehouse(spark, warehouse_dir, run_id)
    refresh(warehouse, input_dir)
    return gold.read_view(warehouse, STORE_MONTHLY)


def warehouses_side_by_side(
    spark: SparkSession,
    input_dir: str,
    archive_dir: str | None = None,
    current_dir: str | None = None,
    archive_namespace: str = "archive",
    current_namespace: str = "current",
) -> DataFrame:
    """Build separate warehouses from the CSV files and raw tables, and return both inventories."""
    same_dir = archive_dir is not None and archive_dir == current_dir
    if same_dir or archive_namespace.lower() == current_namespace.lower():
        raise ValueError(
            "the two warehouses need different folders and different namespaces"
        )
    archive = Warehouse(spark, archive_dir, namespace=archive_namespace)
    current = Warehouse(spark, current_dir, namespace=current_namespace)
    refresh(archive, input_dir)
    refresh_from_raw_tables(current, input_dir)
    return union_all(
        build_inventory(warehouse).select(lit(name).alias("warehouse"), "*")
        for name, warehouse in (("archive", archive), ("current", current))
    )
