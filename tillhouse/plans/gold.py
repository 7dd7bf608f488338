"""Gold layer: business views over the stored silver tables, published to the catalog."""

import logging
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from tillhouse.functions.calendar import PERIOD_MATCHES_MONTH
from tillhouse.functions.ratios import AMOUNT_TYPE
from tillhouse.operators.joins import union_all
from tillhouse.plans import views
from tillhouse.plans.cleaning import EMPLOYEES, LINES
from tillhouse.plans.silver import ensure_clean_tables
from tillhouse.plans.views import View
from tillhouse.storage.catalog import CatalogObject
from tillhouse.storage.scratch import materialize
from tillhouse.storage.warehouse import Warehouse

log = logging.getLogger(__name__)


def publish(
    warehouse: Warehouse, views_to_publish: Iterable[View] = views.VIEWS
) -> None:
    """Create or replace views in the catalog. They reflect later changes to the silver tables."""
    name_of = warehouse.catalog.name_of
    for view in views_to_publish:
        query = view.sql.format(
            lines=f"(SELECT * FROM {name_of(LINES.table)} WHERE {PERIOD_MATCHES_MONTH})",
            employees=name_of(EMPLOYEES.table),
            monthly=name_of(views.EMPLOYEE_MONTHLY),
        )
        warehouse.catalog.enter_view(view, query)
        log.info("published %s", name_of(view))


def read_view(warehouse: Warehouse, view: View) -> DataFrame:
    """Read a view directly from this warehouse's files, unaffected by later catalog changes."""
    if view.reads("monthly"):
        return view.over(monthly=read_view(warehouse, views.EMPLOYEE_MONTHLY))
    warehouse.require_whole(LINES.table, EMPLOYEES.table)
    lines = warehouse.scan(LINES.table).where(PERIOD_MATCHES_MONTH)
    return view.over(lines=lines, employees=warehouse.read(EMPLOYEES.table))


def summarize_rows_and_sales(
    warehouse: Warehouse,
    catalog_object: CatalogObject,
    sales_column: str | None,
    **labels: str,
) -> DataFrame:
    """Read a table or view by name and return one labeled row with its row count and revenue."""
    total_sales = F.sum(sales_column) if sales_column else lit(None)
    return warehouse.spark.table(warehouse.catalog.name_of(catalog_object)).select(
        *(lit(label).alias(name) for name, label in labels.items()),
        count("*").alias("row_count"),
        total_sales.cast(AMOUNT_TYPE).alias("total_sales"),
    )


def _publish_and_read(warehouse: Warehouse, input_dir: str, view: View) -> DataFrame:
    required_views = [views.EMPLOYEE_MONTHLY, view] if view.reads("monthly") else [view]
    entities = [EMPLOYEES, LINES] if required_views[0].reads("employees") else [LINES]
    ensure_clean_tables(warehouse, input_dir, *entities)
    publish(warehouse, required_views)
    return read_view(warehouse, view)


def gold_employee_monthly(
    spark: SparkSession, input_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return monthly sales, sales per hour, three attach rates and return rate per employee."""
    return _publish_and_read(
        Warehouse(spark, warehouse_dir), input_dir, views.EMPLOYEE_MONTHLY
    )


def gold_product_performance(
    spark: SparkSession, input_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return monthly sales, units, protection plans and returns per product."""
    return _publish_and_read(
        Warehouse(spark, warehouse_dir), input_dir, views.PRODUCT_PERFORMANCE
    )


def gold_coaching_targets(
    spark: SparkSession, input_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return each month's top sellers with a low protection attach rate, and that rate's trend."""
    return _publish_and_read(
        Warehouse(spark, warehouse_dir), input_dir, views.COACHING_TARGETS
    )


def gold_employee_trend(
    spark: SparkSession, input_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return each employee's monthly metrics alongside those of their previous recorded month."""
    return _publish_and_read(
        Warehouse(spark, warehouse_dir), input_dir, views.EMPLOYEE_TREND
    )


def gold_employee_scorecard(
    spark: SparkSession, input_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return one row per employee: latest month, latest changes, all-time metrics and trend."""
    return _publish_and_read(
        Warehouse(spark, warehouse_dir), input_dir, views.EMPLOYEE_SCORECARD
    )


def gold_department_summary(
    spark: SparkSession, input_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return headcount, revenue and average employee metrics per department and month."""
    return _publish_and_read(
        Warehouse(spark, warehouse_dir), input_dir, views.DEPARTMENT_SUMMARY
    )


def gold_store_monthly(
    spark: SparkSession, input_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return company-wide headcount, revenue and average employee metrics per month."""
    return _publish_and_read(
        Warehouse(spark, warehouse_dir), input_dir, views.STORE_MONTHLY
    )


def gold_layer_publish(
    spark: SparkSession, input_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish all seven views, then query each by name for its row count and revenue."""
    warehouse = Warehouse(spark, warehouse_dir)
    ensure_clean_tables(warehouse, input_dir, EMPLOYEES, LINES)
    publish(warehouse)
    summaries = (
        summarize_rows_and_sales(
            warehouse, view, view.sales_column, view_name=view.name
        )
        for view in views.VIEWS
    )
    return materialize(union_all(summaries))
