"""Employee performance reports: rankings, all-time stats, ramp-up, attach rates and returns."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    desc,
    expr,
    lit,
    rank,
    try_divide,
    when,
)

from tillhouse.functions.calendar import (
    IS_VALID_MONTH,
    MONTH,
    month_index,
    date_to_month_index,
)
from tillhouse.functions.kpis import (
    IS_PLAN_ELIGIBLE_SALE,
    IS_SALE_OR_RETURN,
    rates,
    totals,
)
from tillhouse.functions.ratios import AMOUNT_TYPE, mean, ratio
from tillhouse.operators.joins import join_null_safe
from tillhouse.plans.dataset import RetailData
from tillhouse.plans.views import PROFILE_COLUMNS, all_time_aggregates, with_month_ranks
from tillhouse.storage.scratch import materialize

TOP_SELLERS = 10
ROLLING_MONTHS = 3
OUTLIER_MIN_LINES = 30
OUTLIER_MIN_Z_SCORE = 3.0


def compute_month_ranks(monthly: DataFrame) -> DataFrame:
    """Return each monthly row with its peer count and percent ranks among those peers."""
    ranked = monthly.sparkSession.sql(with_month_ranks("{monthly}"), monthly=monthly)
    metric_columns = ("sales_per_hour", "protection_attach_rate")
    rank_columns = ("peer_count", "sales_per_hour_rank", "protection_attach_rank")
    return ranked.select(
        *MONTH, "employee_id", *PROFILE_COLUMNS, *metric_columns, *rank_columns
    )


def compute_all_time_stats(monthly: DataFrame) -> DataFrame:
    """Aggregate all-time metrics per employee, taking the max of each descriptive attribute."""
    attribute_columns = (
        "first_name",
        "last_name",
        "department",
        "position",
        "employment_type",
    )
    return monthly.groupBy("employee_id").agg(
        *(F.max(name).alias(name) for name in attribute_columns),
        *(
            expr(expression).alias(name)
            for name, expression in all_time_aggregates().items()
        ),
    )


def get_top_sellers(monthly: DataFrame, top_n: int = TOP_SELLERS) -> DataFrame:
    """Return the top N sellers by sales per hour for each valid month, including ties.

    Each task drops rows outside its local top N before the shuffle.
    """
    rank_window = Window.partitionBy(*MONTH).orderBy(desc("sales_per_hour"))
    return (
        monthly.where(f"{IS_VALID_MONTH} AND sales_per_hour IS NOT NULL")
        .select(
            *MONTH,
            "employee_id",
            *PROFILE_COLUMNS,
            "hours_worked",
            "total_sales",
            "sales_per_hour",
        )
        .withColumn("place", rank().over(rank_window))
        .where(col("place") <= top_n)
    )


def compute_rolling_metrics(
    lines: DataFrame, months: int = ROLLING_MONTHS
) -> DataFrame:
    """Compute each seller's metrics over a trailing window of calendar months."""
    rolling_window = (
        Window.partitionBy("employee_id")
        .orderBy(month_index())
        .rangeBetween(1 - months, 0)
    )
    has_hours = col("hours_worked") > 0
    measures = {
        "months_present": lit(1),
        "total_sales": col("total_sales"),
        "timed_sales": when(has_hours, col("sales_before_returns")),
        "hours": when(has_hours, col("hours_worked")),
        "plans_sold": col("plans_sold"),
        "eligible_lines": col("eligible_lines"),
    }
    return (
        lines.where(IS_VALID_MONTH)
        .groupBy("employee_id", *MONTH)
        .agg(*totals())
        .withColumns(
            {
                name: F.sum(value).over(rolling_window)
                for name, value in measures.items()
            }
        )
        .select(
            "employee_id",
            *MONTH,
            col("months_present").cast("int"),
            col("total_sales").cast(AMOUNT_TYPE),
            ratio("timed_sales", "hours").alias("sales_per_hour"),
            *rates("protection_attach_rate"),
        )
    )


def compute_attach_gaps(lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """Compare each seller's plans sold to those expected at the month's category attach rates."""
    categories = catalog.select("product_id", "category")
    seller_category_totals = (
        join_null_safe(
            lines.where(IS_PLAN_ELIGIBLE_SALE), categories, ["product_id"], "left"
        )
        .groupBy(*MONTH, "category", "employee_id")
        .agg(*totals("eligible_lines", "plans_sold"))
    )
    baseline_rates = seller_category_totals.groupBy(*MONTH, "category").agg(
        (F.sum("plans_sold") / F.sum("eligible_lines")).alias("norm")
    )
    return (
        join_null_safe(seller_category_totals, baseline_rates, [*MONTH, "category"])
        .groupBy(*MONTH, "employee_id")
        .agg(
            F.sum("eligible_lines").alias("eligible_lines"),
            F.sum("plans_sold").alias("plans_sold"),
            expr("sum(eligible_lines * norm) AS expected_plans"),
        )
        .withColumn("attach_index", try_divide("plans_sold", "expected_plans"))
    )


def find_return_outliers(
    lines: DataFrame,
    min_lines: int = OUTLIER_MIN_LINES,
    min_z_score: float = OUTLIER_MIN_Z_SCORE,
) -> DataFrame:
    """Find sellers with unusually many returns, by binomial z-score against the chain-wide rate."""
    seller_totals = materialize(
        lines.where(IS_SALE_OR_RETURN)
        .groupBy("employee_id")
        .agg(*totals("line_count", "return_count"))
    )
    overall_return_rate = seller_totals.select(
        F.sum("return_count") / F.sum("line_count")
    ).scalar()
    z_score = "try_divide(return_count - expected_returns, sqrt(expected_returns * (1 - share)))"
    return (
        seller_totals.withColumn("share", overall_return_rate)
        .withColumn("expected_returns", expr("line_count * share"))
        .withColumn("z_score", expr(z_score))
        .where((col("line_count") >= min_lines) & (col("z_score") >= min_z_score))
        .drop("share")
    )


def compute_performance_by_tenure(
    monthly: DataFrame, employees: DataFrame
) -> DataFrame:
    """Average metrics by tenure, in calendar months since each employee's earliest hire date."""
    hire_months = employees.groupBy("employee_id").agg(
        date_to_month_index(F.min("hire_date")).alias("hire_month")
    )
    return (
        join_null_safe(monthly.where(IS_VALID_MONTH), hire_months, ["employee_id"])
        .withColumn(
            "tenure_months", (month_index() - col("hire_month")).try_cast("int")
        )
        .where("tenure_months >= 0")
        .groupBy("tenure_months")
        .agg(
            count_distinct("employee_id").alias("employee_count"),
            count("*").alias("row_count"),
            mean("sales_per_hour").alias("avg_sales_per_hour"),
            mean("protection_attach_rate").alias("avg_protection_attach_rate"),
        )
    )


def employee_month_ranks(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report each employee's monthly ranks for sales per hour and protection attach rate."""
    return compute_month_ranks(RetailData(spark, input_dir).monthly())


def employee_history_stats(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report each employee's all-time mean, best and worst monthly values for the six metrics."""
    return compute_all_time_stats(RetailData(spark, input_dir).monthly())


def top_employees_per_month(spark: SparkSession, input_dir: str) -> DataFrame:
    """List each month's top ten employees by sales per hour, including ties."""
    return get_top_sellers(RetailData(spark, input_dir).monthly())


def employee_rolling_quarter(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report each seller's metrics over a rolling three-month window to smooth monthly noise."""
    return compute_rolling_metrics(RetailData(spark, input_dir).measured_lines())


def attach_gap_by_employee(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report each seller's attach performance, adjusted for their product category mix."""
    data = RetailData(spark, input_dir)
    return compute_attach_gaps(data.measured_lines(), data.catalog())


def return_rate_outliers(spark: SparkSession, input_dir: str) -> DataFrame:
    """List sellers whose return rate is significantly above the chain-wide rate."""
    return find_return_outliers(
        RetailData(spark, input_dir).lines("employee_id", "is_return")
    )


def tenure_ramp(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report performance by tenure to show how quickly new hires ramp up."""
    data = RetailData(spark, input_dir)
    return compute_performance_by_tenure(data.monthly(), data.employees())
