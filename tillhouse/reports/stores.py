"""Store reports: chain-wide sales trends and monthly KPIs per store."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct

from tillhouse.functions import text
from tillhouse.functions.calendar import IS_VALID_MONTH, MONTH, month_index
from tillhouse.functions.kpis import rates, totals
from tillhouse.functions.ratios import AMOUNT_TYPE, percent_of_positive
from tillhouse.plans.dataset import RetailData
from tillhouse.plans.views import STORE_MONTHLY
from tillhouse.storage.scratch import materialize

# Lag in calendar months for each period-over-period comparison.
COMPARISONS = {"month": 1, "year": 12}


def compute_sales_trend(store_monthly: DataFrame) -> DataFrame:
    """Compute month-over-month, year-over-year and year-to-date sales for each valid month.

    A missing comparison month yields null rather than falling back to an earlier month.
    """
    sales_col = "store_total_sales"
    monthly_sales = materialize(
        store_monthly.where(IS_VALID_MONTH).select(
            *MONTH, sales_col, month_index().alias("index")
        )
    )
    trend = monthly_sales
    prev_cols = []
    change_cols = []
    for period, lag_months in COMPARISONS.items():
        prev_col = f"prev_{period}_sales"
        lagged_sales = monthly_sales.selectExpr(
            f"index + {lag_months} AS index", f"{sales_col} AS {prev_col}"
        )
        trend = trend.join(lagged_sales, "index", "left")
        prev_cols.append(prev_col)
        change_pct = percent_of_positive(f"{sales_col} - {prev_col}", prev_col)
        change_cols.append(change_pct.alias(f"{period}_change_pct"))
    year_to_date = F.sum(sales_col).over(
        Window.partitionBy("year").orderBy("month_num")
    )
    return trend.select(
        *MONTH,
        sales_col,
        *prev_cols,
        *change_cols,
        year_to_date.cast(AMOUNT_TYPE).alias("year_to_date_sales"),
    )


def compute_store_kpis(lines: DataFrame) -> DataFrame:
    """Compute monthly KPIs per store, with rates pooled over lines, not averaged over employees."""
    return (
        lines.groupBy(*MONTH, text.store_name(col("store")).alias("store"))
        .agg(count_distinct("employee_id").alias("employee_count"), *totals())
        .select(
            *MONTH, "store", "employee_count", "line_count", "total_sales", *rates()
        )
    )


def store_sales_trend(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report monthly sales with prior-month and prior-year comparisons and a year-to-date total."""
    return compute_sales_trend(
        STORE_MONTHLY.over(monthly=RetailData(spark, input_dir).monthly())
    )


def branch_monthly_kpis(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report monthly KPIs for each store in the chain."""
    return compute_store_kpis(RetailData(spark, input_dir).lines())
