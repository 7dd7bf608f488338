"""Approximate dashboard metrics computed from mergeable, bounded-size sketches."""

from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    pmod,
    spark_partition_id,
)

from tillhouse.functions.calendar import IS_VALID_MONTH, MONTH
from tillhouse.functions.kpis import IS_SALE, totals
from tillhouse.operators.joins import join_null_safe
from tillhouse.plans.dataset import RetailData
from tillhouse.plans.views import STRONG_SELLER_RANK, WEAK_ATTACH_RANK

# Distinct-count columns. Each HyperLogLog sketch has 2^14 registers, for a 0.8% standard error.
DISTINCT_COUNTS = {
    "receipts": "record_id",
    "sellers": "employee_id",
    "products": "product_id",
}
SKETCH_BITS = 14

# The relative rank error of each quantile is at most 1 / QUANTILE_ACCURACY.
AMOUNT_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
QUANTILE_ACCURACY = 2000

# Tracking this many products bounds the count error at 0.04% of the year's lines. A product with
# at least 0.5% of the lines is therefore always reported, and one below 0.4% never is.
TRACKED_PRODUCTS = 10_000
FREQUENT_SHARE = 0.0045

MERGE_SALT_BUCKETS = 256


def _merge_salt() -> Column:
    """Return a salt to spread a group's partial sketches across reducers before the final merge."""
    return pmod(spark_partition_id(), lit(MERGE_SALT_BUCKETS)).alias("lane")


def estimate_distinct_counts(lines: DataFrame) -> DataFrame:
    """Estimate distinct receipts, sellers and products per valid month and per year.

    Yearly estimates are computed by merging the monthly sketches.
    """
    sketches, estimates = [], []
    for name, column in DISTINCT_COUNTS.items():
        sketches.append(hll_sketch_agg(column, SKETCH_BITS).alias(name))
        estimates.append(hll_sketch_estimate(hll_union_agg(name)).alias(name))
    return (
        lines.where(IS_VALID_MONTH)
        .groupBy(*MONTH, _merge_salt())
        .agg(*totals("line_count"), *sketches)
        .groupingSets([MONTH, ["year"]], *MONTH)
        .agg(F.sum("line_count").alias("line_count"), *estimates)
    )


def estimate_amount_quantiles(lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """Estimate the p50, p90 and p99 sale amounts per month and category."""
    categories = catalog.select("product_id", "category")
    quantiles = percentile_approx(
        "sale_amount", list(AMOUNT_QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        join_null_safe(lines.where(IS_SALE), categories, ["product_id"], "left")
        .groupBy(*MONTH, "category")
        .agg(
            *totals("line_count"),
            *(
                quantiles[index].alias(name)
                for index, name in enumerate(AMOUNT_QUANTILES)
            ),
        )
    )


def estimate_coaching_cutoffs(monthly: DataFrame) -> DataFrame:
    """Estimate each month's percentile cutoffs for high sales per hour and low attach rate."""
    sales_cutoff = percentile_approx(
        "sales_per_hour", STRONG_SELLER_RANK, QUANTILE_ACCURACY
    )
    attach_cutoff = percentile_approx(
        "protection_attach_rate", WEAK_ATTACH_RANK, QUANTILE_ACCURACY
    )
    return monthly.groupBy(*MONTH).agg(
        count("*").alias("row_count"),
        count("sales_per_hour").alias("rated_count"),
        sales_cutoff.alias("sales_per_hour_cutoff"),
        attach_cutoff.alias("protection_attach_cutoff"),
    )


def estimate_frequent_products(
    lines: DataFrame, min_share: float = FREQUENT_SHARE
) -> DataFrame:
    """Return the products whose estimated share of a year's sale lines is at least `min_share`."""
    sketch = expr(f"approx_top_k_accumulate(product_id, {TRACKED_PRODUCTS})")
    merged_sketch = f"approx_top_k_combine(sketch, {TRACKED_PRODUCTS})"
    top_products = expr(
        f"approx_top_k_estimate({merged_sketch}, {ceil(2 / min_share)})"
    )
    return (
        lines.where(IS_SALE)
        .dropna(subset=["year", "product_id"])
        .groupBy("year", _merge_salt())
        .agg(*totals("line_count"), sketch.alias("sketch"))
        .groupBy("year")
        .agg(F.sum("line_count").alias("year_lines"), top_products.alias("leaders"))
        .select("year", "year_lines", inline("leaders"))
        .where(col("count") >= min_share * col("year_lines"))
        .selectExpr(
            "year", "item AS product_id", "year_lines", "count AS estimated_lines"
        )
    )


def approx_monthly_distincts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report approximate distinct counts of receipts, sellers and products per month and year."""
    return estimate_distinct_counts(
        RetailData(spark, input_dir).lines(*MONTH, *DISTINCT_COUNTS.values())
    )


def approx_sale_amount_quantiles(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report approximate median and upper quantiles of line amounts per category and month."""
    data = RetailData(spark, input_dir)
    lines = data.lines(*MONTH, "product_id", "sale_amount", "is_return")
    return estimate_amount_quantiles(lines, data.catalog())


def approx_coaching_cutoffs(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report approximate monthly coaching cutoffs without ranking individual employees."""
    return estimate_coaching_cutoffs(RetailData(spark, input_dir).monthly())


def approx_frequent_products(spark: SparkSession, input_dir: str) -> DataFrame:
    """List each year's most frequently sold products, in bounded memory for any catalog size."""
    return estimate_frequent_products(
        RetailData(spark, input_dir).lines("year", "product_id", "is_return")
    )
