"""POS line data quality checks: invalid rows, duplicates and business rule violations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    expr,
    isnull,
    struct,
    when,
)

from tillhouse.functions.calendar import MONTH
from tillhouse.functions.kpis import totals
from tillhouse.functions.ratios import AMOUNT_TYPE
from tillhouse.operators.placement import has_skewed_key, estimate_task_count
from tillhouse.plans.bronze import read_raw
from tillhouse.plans.cleaning import LINES
from tillhouse.plans.dataset import RetailData
from tillhouse.storage.tables import Table
from tillhouse.storage.warehouse import Warehouse

INVALID_LINES = Table(
    "quarantine", LINES.layout.raw_name, {**LINES.layout.columns, "reason": "string"}
)

FLAGS = ("protection_plan_sold", "membership_sold", "service_sold", "is_return")

# Business rule violations that can remain after cleaning.
VIOLATION_PREDICATES = {
    "no_date": "sale_date IS NULL",
    "outside_month": "year IS NOT NULL AND month_num IS NOT NULL"
    " AND (year(sale_date) <> year OR month(sale_date) <> month_num)",
    "bad_flag": " OR ".join(f"({flag} IN (0, 1)) IS NOT TRUE" for flag in FLAGS),
    "plan_not_eligible": "protection_plan_sold > 0 AND protection_eligible = 'NO'",
    "wrong_sign": "(is_return = 1 AND sale_amount > 0) OR (is_return = 0 AND sale_amount < 0)",
    "no_quantity": "coalesce(quantity, 0) = 0",
}


def find_invalid_rows(raw_lines: DataFrame) -> DataFrame:
    """Return the raw rows rejected before deduplication, each with its first rejection reason."""
    amount_reason = when(col("_amount").isNull(), "bad_amount").otherwise("zero_amount")
    reason = when(col("_seller").isNull(), "bad_employee_id").otherwise(amount_reason)
    return (
        raw_lines.withColumn("_seller", LINES.read("employee_id"))
        .withColumn("_amount", LINES.read("sale_amount"))
        .where("_seller IS NULL OR coalesce(_amount, 0) = 0")
        .select(*raw_lines.columns, reason.alias("reason"))
    )


def summarize_duplicate_lines(valid_lines: DataFrame) -> DataFrame:
    """Summarize how each duplicated key's rows differ and the amount that deduplication drops."""
    non_key_columns = [name for name in LINES.columns if name not in LINES.key]
    return (
        valid_lines.groupBy(*LINES.columns)
        .agg(count("*").alias("rows"))
        .groupBy(*LINES.key)
        .agg(
            F.sum("rows").alias("copies"),
            count("*").alias("versions"),
            F.min("sale_amount").alias("min_amount"),
            F.max("sale_amount").alias("max_amount"),
            F.min(struct(*non_key_columns))["sale_amount"].alias("kept_amount"),
            expr("sum(sale_amount * rows) AS all_amounts"),
        )
        .where("copies > 1")
        .withColumn(
            "dropped_amount", expr("all_amounts - kept_amount").cast(AMOUNT_TYPE)
        )
        .drop("all_amounts")
    )


def count_violations_by_month(lines: DataFrame) -> DataFrame:
    """Count total lines and violations of each rule per booked month."""
    violation_counts = (
        count_if(expr(rule)).alias(name) for name, rule in VIOLATION_PREDICATES.items()
    )
    return lines.groupBy(*MONTH).agg(*totals("line_count"), *violation_counts)


def find_inconsistent_hours(lines: DataFrame) -> DataFrame:
    """Return the employee-months with missing, non-positive or conflicting hours worked."""
    problem = (
        when(col("max_hours").isNull(), "missing")
        .when(col("max_hours") <= 0, "not_positive")
        .when(col("distinct_hours") > 1, "conflicting")
    )
    return (
        lines.groupBy("employee_id", *MONTH)
        .agg(
            *totals("line_count"),
            count_if(isnull("hours_worked")).alias("lines_without_hours"),
            count_distinct("hours_worked").alias("distinct_hours"),
            F.min("hours_worked").alias("min_hours"),
            F.max("hours_worked").alias("max_hours"),
        )
        .withColumn("problem", problem)
        .dropna(subset="problem")
    )


def pos_rejected_rows(
    spark: SparkSession, input_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Quarantine and return the raw POS lines with an invalid employee id or sale amount."""
    warehouse = Warehouse(spark, warehouse_dir)
    warehouse.replace(
        INVALID_LINES, find_invalid_rows(read_raw(spark, input_dir, LINES.layout))
    )
    return warehouse.read(INVALID_LINES)


def pos_duplicate_conflicts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report duplicate POS lines and the sales amount removed by deduplication."""
    raw_lines = RetailData(spark, input_dir).raw(LINES)
    valid_lines = LINES.valid(raw_lines)
    row_count = raw_lines.count()
    # Repartition by key so both aggregations share one shuffle. Skip this for skewed keys, which
    # need partial aggregation before the shuffle.
    if not has_skewed_key(raw_lines, LINES.key, row_count):
        valid_lines = valid_lines.repartition(
            estimate_task_count(spark, row_count), *LINES.key
        )
    return summarize_duplicate_lines(valid_lines)


def pos_rule_violations(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report monthly counts of cleaned lines with an invalid date, flag, sign or quantity."""
    return count_violations_by_month(RetailData(spark, input_dir).measured_lines())


def hours_worked_conflicts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report employee-months with unreliable hours worked, the denominator of sales per hour."""
    return find_inconsistent_hours(
        RetailData(spark, input_dir).lines("employee_id", *MONTH, "hours_worked")
    )
