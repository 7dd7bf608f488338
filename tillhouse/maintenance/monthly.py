"""Incrementally refresh the monthly employee table from the POS feed."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.maintenance.feeds import POS_FEED
from tillhouse.maintenance.merge import FEED_MERGE, merge_feeds
from tillhouse.plans.cleaning import EMPLOYEES, LINES
from tillhouse.plans.silver import ensure_clean_tables
from tillhouse.plans.stored_monthly import STORED_MONTHLY
from tillhouse.storage.warehouse import Warehouse


def employee_monthly_incremental(
    spark: SparkSession, input_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Merge the till feed, and restate the months that it touches in gold.employee_monthly."""
    warehouse = Warehouse(spark, warehouse_dir)
    ensure_clean_tables(warehouse, input_dir, EMPLOYEES, LINES, resuming=FEED_MERGE)
    if not warehouse.holds(STORED_MONTHLY.table) and not warehouse.unfinished_update(
        LINES.table
    ):
        STORED_MONTHLY.catch_up(warehouse)
    merge_feeds(warehouse, input_dir, [POS_FEED])
    STORED_MONTHLY.catch_up(warehouse)
    return warehouse.read(STORED_MONTHLY.table)
