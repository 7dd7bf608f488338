"""Coaching reports: priorities per manager, consecutive-month streaks and outcomes."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc_nulls_last, expr, lit, struct

from tillhouse.functions.calendar import (
    IS_VALID_MONTH,
    MONTH,
    value_at_month_offset,
    month_columns,
    month_index,
)
from tillhouse.functions.ratios import mean
from tillhouse.operators.ordered import ROW_NUMBER, OrderedGroups
from tillhouse.plans.dataset import RetailData
from tillhouse.plans.views import COACHING_TARGETS
from tillhouse.reports.managers import parse_manager_ids
from tillhouse.storage.scratch import materialize


def _get_coaching_months(monthly: DataFrame) -> DataFrame:
    """Return each coaching target's max sales per hour and min attach rate per valid month."""
    return (
        COACHING_TARGETS.over(monthly=monthly.where(IS_VALID_MONTH))
        .groupBy("employee_id", *MONTH)
        .agg(
            F.max("sales_per_hour").alias("sales_per_hour"),
            F.min("protection_attach_rate").alias("protection_attach_rate"),
        )
    )


def get_current_targets(monthly: DataFrame, employees: DataFrame) -> DataFrame:
    """Rank the latest month's coaching targets per manager, lowest attach rate first."""
    monthly = materialize(monthly.where(IS_VALID_MONTH))
    latest_month = monthly.where(
        month_index() == monthly.agg(F.max(month_index())).first()[0]
    )
    managers = (
        parse_manager_ids(employees)
        .groupBy("employee_id")
        .agg(F.min("manager_id").alias("manager_id"))
    )
    targets = (
        _get_coaching_months(latest_month)
        .join(managers, "employee_id", "left")
        .select(
            "employee_id",
            *MONTH,
            "manager_id",
            "sales_per_hour",
            "protection_attach_rate",
        )
    )
    priority_order = [
        "protection_attach_rate",
        desc_nulls_last("sales_per_hour"),
        "employee_id",
    ]
    ranked = OrderedGroups.of(targets, ["manager_id"], priority_order).with_columns(
        priority=ROW_NUMBER
    )
    return ranked.rows.withColumn("priority", col("priority").cast("int"))


def find_streaks(monthly: DataFrame) -> DataFrame:
    """Find each employee's streaks of consecutive calendar months on the coaching list.

    Uses gaps and islands: the month index minus the row number is constant within a streak, so
    it serves as the grouping key.
    """
    row_number = F.row_number().over(Window.partitionBy("employee_id").orderBy(*MONTH))
    return (
        _get_coaching_months(monthly)
        .withColumn("run", month_index() - row_number)
        .groupBy("employee_id", "run")
        .agg(
            *month_columns(F.min(month_index()), prefix="start_"),
            *month_columns(F.max(month_index()), prefix="end_"),
            count("*").cast("int").alias("months"),
            F.min("protection_attach_rate").alias("lowest_attach_rate"),
        )
        .drop("run")
    )


def compute_outcomes(monthly: DataFrame) -> DataFrame:
    """Summarize how the attach rates of each month's targets changed one calendar month later."""
    monthly = materialize(monthly.where(IS_VALID_MONTH))
    employee_month_key = ["employee_id", *MONTH]
    targets = _get_coaching_months(monthly).select(
        *employee_month_key, lit(True).alias("listed")
    )
    return (
        monthly.groupBy(*employee_month_key)
        .agg(F.min("protection_attach_rate").alias("rate"))
        .join(targets, employee_month_key, "left")
        .withColumn(
            "next", value_at_month_offset(struct("rate", "listed"), 1, "employee_id")
        )
        .where("listed")
        .groupBy(*MONTH)
        .agg(
            count("*").alias("targets"),
            count("next").alias("followed"),
            expr("count_if(next.rate > rate) AS improved"),
            count("next.listed").alias("still_targets"),
            mean("next.rate - rate").alias("avg_change"),
        )
    )


def coaching_list_by_manager(spark: SparkSession, input_dir: str) -> DataFrame:
    """List each manager's current coaching targets in priority order."""
    data = RetailData(spark, input_dir)
    return get_current_targets(data.monthly(), data.employees())


def coaching_streaks(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report each employee's consecutive months on the coaching list."""
    return find_streaks(RetailData(spark, input_dir).monthly())


def coaching_outcomes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report how each month's coaching targets performed in the following month."""
    return compute_outcomes(RetailData(spark, input_dir).monthly())
