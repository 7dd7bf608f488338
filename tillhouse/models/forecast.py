"""Forecast monthly sales for each department.

The forecast averages two estimates. The seasonal naive estimate is the same month of the last
training year, which captures the department's own seasonality but also its noise. The other is the
department's recent level times chain-wide seasonality, which is smooth and tracks growth.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, try_divide

from tillhouse.functions.calendar import IS_VALID_MONTH, MONTH
from tillhouse.plans.dataset import RetailData
from tillhouse.plans.views import DEPARTMENT_SUMMARY
from tillhouse.storage.scratch import materialize

LAST_TRAINING_YEAR = 2024
FORECAST_HORIZON_MONTHS = 6

# Exponential decay for a department's level: each month's weight relative to the next month's.
MONTHLY_DECAY = 0.85


def forecast_sales(
    summary: DataFrame,
    last_training_year: int = LAST_TRAINING_YEAR,
    horizon_months: int = FORECAST_HORIZON_MONTHS,
) -> DataFrame:
    """Forecast the next year's first months for departments with sales in all 12 prior months."""
    sales = materialize(
        summary.where(f"{IS_VALID_MONTH} AND department IS NOT NULL").selectExpr(
            "department", *MONTH, "department_total_sales AS sales"
        )
    )
    full_years = (
        sales.where(col("year") <= last_training_year)
        .withColumn("months", count("*").over(Window.partitionBy("department", "year")))
        .where("months = 12")
    )
    seasonality = full_years.groupBy("month_num").agg(
        F.sum("sales").cast("double").alias("season")
    )

    department_window = Window.partitionBy("department")
    recency_weight = F.pow(MONTHLY_DECAY, 12 - col("month_num"))
    level = try_divide(
        F.sum(recency_weight * col("sales")).over(department_window),
        F.sum(recency_weight * col("season")).over(department_window),
    )
    smoothed_sales = coalesce(level * col("season"), col("sales"))
    forecasts = (
        full_years.where(col("year") == last_training_year)
        .join(seasonality, "month_num")
        .withColumn("forecast_sales", (smoothed_sales + col("sales")) / 2)
        .where(col("month_num") <= horizon_months)
        .withColumn("year", col("year") + 1)
        .withColumnRenamed("sales", "last_year_sales")
    )
    actuals = sales.withColumnRenamed("sales", "actual_sales")
    return forecasts.join(actuals, ["department", *MONTH], "left").select(
        "department", *MONTH, "actual_sales", "last_year_sales", "forecast_sales"
    )


def department_sales_forecast(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each department's six-month sales forecast alongside actual sales."""
    return forecast_sales(
        DEPARTMENT_SUMMARY.over(monthly=RetailData(spark, input_dir).monthly())
    )
