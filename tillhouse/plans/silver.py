"""Silver layer: write the typed, standardized tables, deduplicated by key."""

import logging
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_if, isnull, lit

from tillhouse.concurrency import map_concurrently
from tillhouse.operators.joins import union_all
from tillhouse.plans.bronze import read_raw
from tillhouse.plans.cleaning import EMPLOYEES, ENTITIES, LINES, PRODUCTS, Entity
from tillhouse.sources.layouts import MESSAGE_COLUMNS
from tillhouse.storage.warehouse import FULL_LOAD, Warehouse

log = logging.getLogger(__name__)


def with_null_message_metadata(clean_df: DataFrame) -> DataFrame:
    """Add null message metadata columns to rows that did not come from the feed."""
    return clean_df.withColumns(
        {name: lit(None).cast(data_type) for name, data_type in MESSAGE_COLUMNS.items()}
    )


def reload_transaction(
    warehouse: Warehouse, *entities: Entity
) -> AbstractContextManager[None]:
    """Return a context manager that prevents reports from reading a partial silver reload."""
    return warehouse.updating(FULL_LOAD, *(entity.table for entity in entities))


def replace(warehouse: Warehouse, entity: Entity, clean_df: DataFrame) -> None:
    """Overwrite the entity's silver table and discard the state tied to its previous contents.

    The data is written without repartitioning, so it should come from `clean_for_storing`.
    """
    warehouse.catalog.require_free(entity.table)
    warehouse.invalidate(entity.table)
    warehouse.discard(entity.voids)
    warehouse.discard(entity.recovered)
    warehouse.replace(entity.table, with_null_message_metadata(clean_df), gather=False)


def ensure_clean_tables(
    warehouse: Warehouse, input_dir: str, *entities: Entity, resuming: str | None = None
) -> None:
    """Build missing silver tables, preserving existing ones and any changes merged into them.

    Raises an error if a table has an incomplete update, unless the caller is `resuming` it.
    """

    def ensure_table(entity: Entity) -> None:
        warehouse.require_whole(entity.table, resuming=resuming)
        warehouse.finish_rewrite(entity.table)
        if warehouse.holds(entity.table):
            warehouse.register(entity.table)
        else:
            raw_df = read_raw(warehouse.spark, input_dir, entity.layout)
            replace(warehouse, entity, entity.clean_for_storing(raw_df))

    map_concurrently(warehouse.spark, ensure_table, entities)


def _rebuild_and_read(
    warehouse: Warehouse, input_dir: str, entity: Entity
) -> DataFrame:
    clean_df = entity.clean_for_storing(
        read_raw(warehouse.spark, input_dir, entity.layout)
    )
    with reload_transaction(warehouse, entity):
        replace(warehouse, entity, clean_df)
    return warehouse.read(entity.table).select(*entity.columns)


def _audit_row_counts(
    warehouse: Warehouse, entity: Entity, raw_df: DataFrame
) -> DataFrame:
    """Count raw rows by cleaning outcome. Avoids accumulators, which double-count retried tasks."""
    rows_without_id = lit(0).cast("bigint")
    if entity.required_id:
        deduplicated_df = entity.winners(raw_df, [entity.required_id])
        rows_without_id = deduplicated_df.select(
            count_if(isnull(entity.required_id))
        ).scalar()
    rows_written = warehouse.read(entity.table).select(count("*")).scalar()
    return (
        entity.typed(raw_df)
        .selectExpr(
            "count(*) AS rows_read", f"count_if({entity.is_valid}) AS rows_valid"
        )
        .withColumns({"rows_without_id": rows_without_id, "rows_written": rows_written})
        .selectExpr(
            f"'{entity.name}' AS table_name",
            "rows_read",
            "rows_read - rows_valid AS rows_invalid",
            "rows_valid - rows_without_id - rows_written AS rows_repeated",
            "rows_without_id",
            "rows_written",
        )
    )


def silver_employees(
    spark: SparkSession, input_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild silver.employees, one row per person, and return it."""
    return _rebuild_and_read(Warehouse(spark, warehouse_dir), input_dir, EMPLOYEES)


def silver_products(
    spark: SparkSession, input_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild silver.products, one row per product name, and return it."""
    return _rebuild_and_read(Warehouse(spark, warehouse_dir), input_dir, PRODUCTS)


def silver_pos_transactions(
    spark: SparkSession, input_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild silver.pos_transactions, without invalid or repeated lines, and return it."""
    return _rebuild_and_read(Warehouse(spark, warehouse_dir), input_dir, LINES)


def silver_layer_rebuild(
    spark: SparkSession, input_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild all three silver tables and return a row count audit for each."""
    warehouse = Warehouse(spark, warehouse_dir)
    raw_dfs = {
        entity.name: read_raw(spark, input_dir, entity.layout) for entity in ENTITIES
    }

    def rebuild_and_audit(entity: Entity) -> DataFrame:
        replace(warehouse, entity, entity.clean_for_storing(raw_dfs[entity.name]))
        return _audit_row_counts(warehouse, entity, raw_dfs[entity.name])

    log.info("silver layer: cleaning from %s", input_dir)
    with reload_transaction(warehouse, *ENTITIES):
        audit_dfs = map_concurrently(spark, rebuild_and_audit, ENTITIES)
    log.info("silver layer: done")
    return union_all(audit_dfs)
