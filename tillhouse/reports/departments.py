"""Department reports: rankings, seasonality, labor cost and sales rollups."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    count_distinct,
    count_if,
    desc,
    expr,
    greatest,
    grouping_id,
    rank,
    when,
    zeroifnull,
)

from tillhouse.functions import text
from tillhouse.functions.calendar import IS_VALID_MONTH, MONTH, value_at_month_offset
from tillhouse.functions.ratios import (
    AMOUNT_TYPE,
    amount_or_zero,
    percent,
    percent_of_positive,
)
from tillhouse.operators.joins import join_null_safe
from tillhouse.plans.dataset import RetailData
from tillhouse.plans.views import DEPARTMENT_SUMMARY

# Grouping columns for each level of the sales rollup.
ROLLUP_LEVELS = {
    "department_month": ("year", "month_num", "department"),
    "month": ("year", "month_num"),
    "department_year": ("year", "department"),
    "year": ("year",),
    "total": (),
}


def rank_departments(summary: DataFrame) -> DataFrame:
    """Rank non-null departments per valid month, adding sales share and prior-month sales rank."""
    month_window = Window.partitionBy(*MONTH)

    def rank_by(metric: str) -> Column:
        return rank().over(month_window.orderBy(desc(metric)))

    return (
        summary.where(f"{IS_VALID_MONTH} AND department IS NOT NULL")
        .select(
            *MONTH,
            "department",
            "department_total_sales",
            "avg_protection_attach_rate",
            rank_by("department_total_sales").alias("sales_place"),
            rank_by("avg_protection_attach_rate").alias("attach_place"),
            F.sum("department_total_sales").over(month_window).alias("month_sales"),
        )
        .withColumn("sales_share_pct", percent("department_total_sales", "month_sales"))
        .withColumn(
            "prev_sales_place",
            value_at_month_offset(col("sales_place"), -1, "department"),
        )
        .drop("month_sales")
    )


def pivot_monthly_sales(monthly: DataFrame) -> DataFrame:
    """Pivot sales to one row per year and department, with a column for each of the 12 months."""
    columns = {month_num: f"sales_{month_num:02}" for month_num in range(1, 13)}
    month_sales = [
        F.sum(when(col("month_num") == month_num, col("total_sales")))
        .cast(AMOUNT_TYPE)
        .alias(name)
        for month_num, name in columns.items()
    ]
    best_month = array_position(array(*columns.values()), greatest(*columns.values()))
    return (
        monthly.where(IS_VALID_MONTH)
        .groupBy("year", "department")
        .agg(*month_sales, F.sum("total_sales").cast(AMOUNT_TYPE).alias("year_sales"))
        .withColumn("best_month_num", best_month.cast("int"))
    )


def compute_labor_costs(monthly: DataFrame, employees: DataFrame) -> DataFrame:
    """Compare labor cost to sales per department and month, for rows with valid pay and hours."""
    hourly_rates = (
        employees.select("employee_id", text.decimal(col("hourly_rate")).alias("rate"))
        .where("rate > 0")
        .groupBy("employee_id")
        .agg(F.min("rate").alias("rate"))
    )
    is_costed = expr("rate IS NOT NULL AND coalesce(hours_worked, 0) > 0")

    def sum_if_costed(expression: str) -> Column:
        return F.sum(when(is_costed, expr(expression)))

    return (
        join_null_safe(monthly, hourly_rates, ["employee_id"], "left")
        .groupBy(*MONTH, "department")
        .agg(
            count_if(is_costed).alias("costed_rows"),
            count_if(~is_costed).alias("uncosted_rows"),
            zeroifnull(sum_if_costed("hours_worked")).alias("hours"),
            amount_or_zero(sum_if_costed("hours_worked * rate")).alias("labor_cost"),
            amount_or_zero(sum_if_costed("total_sales")).alias("costed_sales"),
        )
        .withColumn("labor_cost_pct", percent_of_positive("labor_cost", "costed_sales"))
    )


def subtotals(monthly: DataFrame) -> DataFrame:
    """Aggregate sales and distinct employee counts at every rollup level in a single pass."""
    group_columns = ROLLUP_LEVELS["department_month"]

    def get_grouping_id(grouping_set: tuple[str, ...]) -> int:
        return sum(
            1 << bit
            for bit, name in enumerate(reversed(group_columns))
            if name not in grouping_set
        )

    level = coalesce(
        *(
            when(grouping_id() == get_grouping_id(keys), name)
            for name, keys in ROLLUP_LEVELS.items()
        )
    )
    return (
        monthly.groupingSets(list(ROLLUP_LEVELS.values()), *group_columns)
        .agg(
            level.alias("level"),
            count_distinct("employee_id").alias("employee_count"),
            F.sum("total_sales").cast(AMOUNT_TYPE).alias("total_sales"),
        )
        .select("level", *group_columns, "employee_count", "total_sales")
    )


def department_ranking(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report monthly department rankings alongside the previous month's sales rank."""
    monthly = RetailData(spark, input_dir).monthly()
    return rank_departments(DEPARTMENT_SUMMARY.over(monthly=monthly))


def department_sales_by_month(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report each department's yearly sales pivoted by month to show seasonality."""
    return pivot_monthly_sales(RetailData(spark, input_dir).monthly())


def labor_cost_by_department(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report each department's monthly labor cost relative to its sales."""
    data = RetailData(spark, input_dir)
    return compute_labor_costs(data.monthly(), data.employees())


def sales_rollup(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report sales and headcount with department, month and year subtotals and a grand total."""
    return subtotals(RetailData(spark, input_dir).monthly())
