"""Cleaned lines and sales aggregates maintained from the POS feed, including corrections and voids.

Each micro-batch is merged like a batch feed. The stored lines are the only state. They are
partitioned by day, so a correction rewrites that day's partition and new lines are only appended.
Aggregates are recomputed from the lines for the days or employees affected by a batch, so
superseded messages no longer contribute. Because a table supports one writer at a time, each stream
maintains its own lines table with only the columns it needs.
"""

from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, zeroifnull

from tillhouse.functions import text
from tillhouse.functions.calendar import MONTH
from tillhouse.functions.kpis import MEASURE_COLUMNS, totals
from tillhouse.functions.ratios import AMOUNT_TYPE
from tillhouse.maintenance.feeds import POS_FEED, Feed
from tillhouse.maintenance.merge import apply_messages
from tillhouse.plans.cleaning import EMPLOYEES, LINES
from tillhouse.plans.silver import ensure_clean_tables
from tillhouse.plans.stored_monthly import define_monthly_table
from tillhouse.sources.inputs import InputFolder
from tillhouse.storage.derived import DerivedTable
from tillhouse.storage.scratch import temporary_tables
from tillhouse.storage.tables import BY_BOOKED_DAY, BY_SALE_DAY, Partitioning, Table
from tillhouse.storage.warehouse import Warehouse
from tillhouse.streaming.runner import AVAILABLE_NOW, Pace, run_stream

DAILY_COLUMNS = {
    "sale_date": "date",
    "store": "string",
    "line_count": "bigint",
    "total_sales": AMOUNT_TYPE,
    "return_count": "bigint",
    "plans_sold": "bigint",
}


def daily_store_sales(lines: DataFrame) -> DataFrame:
    """Aggregate line counts, sales, returns and protection plans by sale date and store."""
    return lines.groupBy("sale_date", text.store_name(col("store")).alias("store")).agg(
        *totals("line_count", "total_sales"),
        expr("count_if(is_return = 1) AS return_count"),
        zeroifnull(F.sum("protection_plan_sold")).alias("plans_sold"),
    )


def _build_till_feed(
    name: str, partitioning: Partitioning, columns: Sequence[str]
) -> Feed:
    column_parsers = {
        column: parser
        for column, parser in LINES.readings.items()
        if column in (*LINES.key, *columns)
    }
    entity = replace(
        LINES, name=name, readings=column_parsers, partitioning=partitioning
    )
    return replace(POS_FEED, entity=entity)


LIVE_LINES = _build_till_feed("live_pos_transactions", BY_SALE_DAY, list(LINES.columns))

_MONTHLY_LINES = _build_till_feed(
    "live_employee_monthly_lines", BY_BOOKED_DAY, [*MONTH, *MEASURE_COLUMNS]
)
LIVE_MONTHLY = define_monthly_table(
    "live_employee_monthly", _MONTHLY_LINES.entity.table
)

_DAILY_LINES = _build_till_feed(
    "live_daily_store_sales_lines",
    BY_SALE_DAY,
    ["sale_amount", "protection_plan_sold", "is_return", "store"],
)
LIVE_DAILY = DerivedTable(
    Table("gold", "live_daily_store_sales", DAILY_COLUMNS, BY_SALE_DAY),
    daily_store_sales,
    _DAILY_LINES.entity.table,
)


def _run_feed_stream(
    warehouse: Warehouse,
    input_dir: str,
    pace: Pace,
    target: Table,
    process_batch: Callable[..., None],
) -> DataFrame:
    stream_df = InputFolder(warehouse.spark, input_dir).feed_stream(
        LINES.layout, pace.files_per_batch
    )
    return run_stream(
        warehouse,
        target,
        stream_df,
        lambda batch_df, _: process_batch(warehouse, batch_df),
        pace,
    )


def _update_lines(warehouse: Warehouse, messages: DataFrame) -> None:
    apply_messages(warehouse, LIVE_LINES, messages)


def _update_employee_monthly(warehouse: Warehouse, messages: DataFrame) -> None:
    """Merge the messages and refresh monthly aggregates for the affected employees.

    `employee_id` is part of a line's key, so a message cannot affect any other employee.
    """
    apply_messages(warehouse, _MONTHLY_LINES, messages)
    employee_ids_df = messages.select(
        LINES.read("employee_id").alias("employee_id")
    ).distinct()
    with temporary_tables(warehouse.spark) as materialize:
        LIVE_MONTHLY.catch_up(warehouse, among=materialize(employee_ids_df))


def _update_daily_store_sales(warehouse: Warehouse, messages: DataFrame) -> None:
    apply_messages(warehouse, _DAILY_LINES, messages)
    LIVE_DAILY.catch_up(warehouse)


def stream_silver_pos(
    spark: SparkSession,
    input_dir: str,
    warehouse_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain a cleaned, deduplicated table of POS lines from the live feed."""
    warehouse = Warehouse(spark, warehouse_dir)
    return _run_feed_stream(
        warehouse, input_dir, pace, LIVE_LINES.entity.table, _update_lines
    )


def stream_employee_monthly(
    spark: SparkSession,
    input_dir: str,
    warehouse_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain each employee's month-to-date performance metrics from the live feed."""
    warehouse = Warehouse(spark, warehouse_dir)
    ensure_clean_tables(warehouse, input_dir, EMPLOYEES)
    return _run_feed_stream(
        warehouse, input_dir, pace, LIVE_MONTHLY.table, _update_employee_monthly
    )


def stream_daily_store_sales(
    spark: SparkSession,
    input_dir: str,
    warehouse_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain daily sales per store, attributing late-arriving lines to their sale date."""
    return _run_feed_stream(
        Warehouse(spark, warehouse_dir),
        input_dir,
        pace,
        LIVE_DAILY.table,
        _update_daily_store_sales,
    )
