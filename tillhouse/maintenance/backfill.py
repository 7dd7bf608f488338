"""Backfill whole months of cleaned POS lines from archived or re-exported files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillhouse.functions.calendar import IS_VALID_MONTH, MONTH, FALLBACK_PERIOD
from tillhouse.functions.kpis import totals
from tillhouse.plans.cleaning import LINES
from tillhouse.plans.silver import ensure_clean_tables, with_null_message_metadata
from tillhouse.sources.inputs import InputFolder
from tillhouse.storage.scratch import materialize, temporary_tables
from tillhouse.storage.warehouse import Warehouse

BACKFILL = "backfill"


def backfill(warehouse: Warehouse, raw_df: DataFrame) -> DataFrame:
    """Overwrite each valid month present in the raw rows and return those months.

    Each month is a partition, so existing rows need not be read. The exception is out-of-range
    years, which share the fallback partition; its other rows are preserved.
    """
    table = LINES.table
    warehouse.finish_rewrite(table)
    with temporary_tables(warehouse.spark) as stage:
        incoming = with_null_message_metadata(
            stage(LINES.clean(raw_df).where(IS_VALID_MONTH))
        )
        months = materialize(incoming.select(*MONTH).distinct())
        periods = table.partitioning.values_in(months)
        is_fallback = table.partitioning.value() == FALLBACK_PERIOD
        retained = warehouse.read(table, [FALLBACK_PERIOD]).join(
            months, list(MONTH), "left_anti"
        )
        with warehouse.updating(BACKFILL, table):
            if regular_periods := [
                period for period in periods if period != FALLBACK_PERIOD
            ]:
                warehouse.replace_partitions(
                    table, incoming.where(~is_fallback), regular_periods
                )
            if FALLBACK_PERIOD in periods:
                fallback_rows = incoming.where(is_fallback).unionByName(retained)
                warehouse.rewrite(table, fallback_rows, [FALLBACK_PERIOD])
    return months


def pos_backfill_months(
    spark: SparkSession, input_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Backfill silver.pos_transactions from the till files, and sum up each month afterwards."""
    warehouse = Warehouse(spark, warehouse_dir)
    ensure_clean_tables(warehouse, input_dir, LINES, resuming=BACKFILL)
    reloaded = backfill(
        warehouse, InputFolder(spark, input_dir).delivery(LINES.layout).accepted
    )
    return (
        warehouse.read(LINES.table)
        .groupBy(*MONTH)
        .agg(*totals("line_count", "total_sales"))
        .join(reloaded.withColumn("reloaded", lit(True)), list(MONTH), "left")
        .fillna({"reloaded": False})
    )
