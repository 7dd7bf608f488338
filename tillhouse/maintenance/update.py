"""Incrementally update the warehouse from all feeds and report the restated metrics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnull, struct, when

from tillhouse.functions.calendar import MONTH
from tillhouse.functions.ratios import AMOUNT_TYPE
from tillhouse.maintenance.feeds import CATALOG_FEED, EMPLOYEE_FEED, POS_FEED
from tillhouse.maintenance.merge import merge_feeds
from tillhouse.plans import gold
from tillhouse.plans.cleaning import ENTITIES
from tillhouse.plans.silver import ensure_clean_tables
from tillhouse.plans.views import DEPARTMENT_SUMMARY, METRICS
from tillhouse.storage.tables import Table
from tillhouse.storage.warehouse import Warehouse

UPDATE_ALL_OPERATION = "update from all feeds"
STATES = ("before", "after")

# Snapshot of the department view, persisted so an interrupted update keeps its baseline on resume.
PRE_UPDATE_SNAPSHOT = Table(
    "gold",
    "department_summary_before_update",
    {
        **dict.fromkeys(MONTH, "int"),
        "department": "string",
        "employee_count": "bigint",
        "department_total_sales": AMOUNT_TYPE,
        **{
            f"avg_{metric}": AMOUNT_TYPE
            for metric in METRICS
            if metric != "total_sales"
        },
    },
)

# Department view metrics reported before and after the update, keyed by output column prefix.
COMPARED_METRICS = {
    "employees": "employee_count",
    "sales": "department_total_sales",
    "attach": "avg_protection_attach_rate",
}


def find_restatements(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compare all metrics and label each department-month added, removed, restated or unchanged."""
    key = [*MONTH, "department"]
    metrics = struct(*(name for name in before.columns if name not in key))
    snapshots = before.select(*key, metrics.alias("before")).unionByName(
        after.select(*key, metrics.alias("after")), allowMissingColumns=True
    )
    status = (
        when(isnull("before"), "added")
        .when(isnull("after"), "removed")
        .when(expr("before <=> after"), "unchanged")
        .otherwise("restated")
    )
    comparison_cols = (
        col(f"{state}.{metric}").alias(f"{prefix}_{state}")
        for prefix, metric in COMPARED_METRICS.items()
        for state in STATES
    )
    paired = snapshots.groupBy(*key).agg(
        *(F.max(state).alias(state) for state in STATES)
    )
    return paired.select(*key, status.alias("status"), *comparison_cols)


def warehouse_incremental_update(
    spark: SparkSession, input_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Apply the POS, employee and catalog feeds as one update and return the restatements."""
    warehouse = Warehouse(spark, warehouse_dir)
    ensure_clean_tables(warehouse, input_dir, *ENTITIES, resuming=UPDATE_ALL_OPERATION)
    if not any(warehouse.unfinished_update(entity.table) for entity in ENTITIES):
        gold.publish(warehouse)
        warehouse.replace(
            PRE_UPDATE_SNAPSHOT, gold.read_view(warehouse, DEPARTMENT_SUMMARY)
        )
    merge_feeds(
        warehouse,
        input_dir,
        [POS_FEED, EMPLOYEE_FEED, CATALOG_FEED],
        UPDATE_ALL_OPERATION,
    )
    gold.publish(warehouse)
    after = gold.read_view(warehouse, DEPARTMENT_SUMMARY)
    return find_restatements(warehouse.read(PRE_UPDATE_SNAPSHOT), after)
